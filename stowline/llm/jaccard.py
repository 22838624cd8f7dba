"""Exact n-gram Jaccard similarity self-join, implemented as a blocked sparse matrix product.

The incidence matrix has one row per document and one column per shingle, so multiplying it by its
transpose gives every pairwise overlap. Sets of sizes ``a`` and ``b`` have similarity at least ``t``
if and only if their overlap is at least ``t / (1 + t) * (a + b)``, which is at least ``t`` times
either size. These bounds prune the product without losing any similar pair (*link*):

1. Identical sets are deduplicated into one row.
2. Rows with too many unique shingles to meet the threshold are dropped. Checking the lowest
   shingles of each set is enough, so most of the matrix is never shuffled.
3. Each column block of the remaining rows drops singleton columns and merges identical columns into
   one weighted column, so a shared passage becomes a single column. The results are then shuffled
   back to the row chunks.
4. Prefix filtering: similar rows must share a column that is among the rarest of both. Rows are
   assigned to a *bucket* keyed by the minimum document id of each such column.
5. Buckets are packed or split into *tiles* of bounded size. Each task multiplies one tile,
   accumulates the overlaps, and discards the pairs below their bound.

Text is split into words on ASCII whitespace, with A-Z lowercased. A text with fewer words than the
shingle width is a single shingle. Shingles and columns are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.llm.documents import doc_id, filter_by_ids, map_documents, text
from stowline.llm.incidence import (
    CELL_COLUMNS,
    MEMBERS_BLOCK,
    PART_COLUMNS,
    PRIVATE_COLUMNS,
    PROFILE_COLUMNS,
    ROW_COLUMNS,
    column_parts,
    count_private,
    merge_columns,
    profile_sets,
    reduce_rows,
    tile_forest,
    tile_links,
    total_private,
)
from stowline.operators.components import connected_components, with_component
from stowline.operators.frames import lookup_join, top_n_per_group
from stowline.scratch import materialize


class JaccardJoin:
    """Find pairs of ``docs`` whose ``width``-word shingle sets meet a Jaccard ``threshold``.

    A document with no words or a null id matches nothing. Rows with the same id are treated as one
    document; if their texts differ, the text that sorts first is used for comparison.
    ``block_entries`` and ``block_rows`` control task size and never affect the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.75,
        block_entries: int = 500_000,
        block_rows: int = 512,
    ):
        if width < 1 or not 0.001 <= threshold <= 1:
            raise ValueError("width must be at least 1, and threshold from 0.001 to 1")
        self._docs, self._width = docs, width
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        self._block_entries = block_entries
        self._block_rows = block_rows
        self._profiles = materialize(
            map_documents(docs, partial(profile_sets, width=width), PROFILE_COLUMNS)
        )
        self._sets = materialize(self._group_equal_sets())
        self._matrix = materialize(self._reduced_rows(self._screen()))
        self._members = materialize(self._fill_buckets())

    def membership(self) -> DataFrame:
        """Map each ``doc_id`` to its ``representative``, the minimum id with the same set."""
        return self._sets.select("doc_id", "representative")

    def links(self) -> DataFrame:
        """Return all similar pairs of representatives.

        Each row has ``doc_id`` < ``other_id``, ``shared`` and ``union``. The output is quadratic
        in the size of a near-duplicate cluster, so ``components`` does not use it.
        """
        cross_tiles = self._tiles_across(
            self._crowded_members(), F.col("tight"), F.lit(True)
        )
        schema = "doc_id long, other_id long, shared long, union long"
        return self._multiply(
            self._tiles_within().union(cross_tiles), tile_links, schema
        ).distinct()

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (minimum connected id).

        Whatever its size, a bucket is first multiplied only within random overlapping blocks, which
        connects a large near-duplicate cluster in linear time. Pairs inside the bucket's largest
        component are then redundant and can be skipped. All its other pairs are still compared.
        """
        components = connected_components(self._forest(self._tiles_within()))
        if not self._crowded_members().isEmpty():
            components = materialize(components)
            remaining_tiles = materialize(self._tiles_outside_cores(components))
            if not remaining_tiles.isEmpty():
                components = connected_components(
                    components.union(self._forest(remaining_tiles))
                )
        labels = with_component(
            self.membership(), "representative", components, "component_id"
        )
        sizes = self._profiles.select("doc_id", F.col("size").alias("n_shingles"))
        return sizes.join(labels.drop("representative"), "doc_id", "left")

    def survivors(self) -> DataFrame:
        """Deduplicate ``docs``, keeping rows whose id is null or the minimum in their component."""
        duplicate_ids = materialize(
            self.components().filter("component_id != doc_id").select("doc_id")
        )
        return filter_by_ids(
            self._docs, duplicate_ids, duplicate_ids.count(), "left_anti"
        )

    def _group_equal_sets(self) -> DataFrame:
        """Assign each id a representative. Ids with empty or conflicting sets map to themselves."""
        key_columns = ["size", "set_high", "set_low"]
        documents = (
            self._profiles.filter("doc_id IS NOT NULL")
            .groupBy("doc_id")
            .agg(
                *(F.max(name).alias(name) for name in key_columns),
                (F.min("set_low") != F.max("set_low")).alias("ambiguous"),
            )
        )
        groups = documents.filter("size > 0 AND NOT ambiguous").groupBy(*key_columns)
        group_stats = groups.agg(
            F.min("doc_id").alias("lowest"), F.count("*").alias("copies")
        )
        matched = lookup_join(
            documents,
            group_stats.filter("copies > 1"),
            key_columns,
            condition="NOT ambiguous",
        )
        representative = F.coalesce("lowest", "doc_id").alias("representative")
        return matched.select("doc_id", "size", "ambiguous", representative)

    def _screen(self) -> DataFrame:
        """Return the representatives that are candidates for a match.

        Take the same fraction, greater than ``1 - t``, of the lowest shingles of each set. For a
        row of size ``a``, fewer than ``(1 - t) * a + 1`` of the shingles in its prefix can be
        missing from the prefix of a similar row.
        """
        max_distance = 1 - self._threshold
        share = min(max(max_distance * Fraction(4, 3), Fraction(1, 10)), Fraction(1))
        num_entries = self._profiles.agg(F.sum("size")).first()[0] or 0
        parts = self._column_parts(
            self._docs.filter("doc_id IS NOT NULL"), share, num_entries
        )
        unique_counts = (
            parts.filter(F.col("block") != MEMBERS_BLOCK)
            .drop("bundles")
            .groupBy("block")
            .applyInArrow(count_private, PRIVATE_COLUMNS)
            .groupBy("slab")
            .applyInArrow(total_private, "doc_id long, private long")
        )
        representatives = self._sets.filter("doc_id = representative AND size > 0")
        within_bound = (F.zeroifnull("private") - 1) * max_distance.denominator < F.col(
            "size"
        ) * max_distance.numerator
        return materialize(
            representatives.join(unique_counts, "doc_id", "left").filter(
                within_bound | F.col("ambiguous")
            )
        )

    def _column_parts(
        self, docs: DataFrame, share: Fraction, num_entries: int
    ) -> DataFrame:
        num_blocks = int(num_entries * share) // self._block_entries + 1
        kernel = partial(
            column_parts, width=self._width, share=share, blocks=num_blocks
        )
        return map_documents(docs, kernel, PART_COLUMNS)

    def _reduced_rows(self, candidates: DataFrame) -> DataFrame:
        """Build the candidates' matrix, merging identical columns into one weighted column."""
        num_docs, num_entries = candidates.agg(F.count("*"), F.sum("size")).first()
        docs = self._docs.select(doc_id().alias("doc_id"), text().alias("text"))
        docs = top_n_per_group(
            filter_by_ids(docs, candidates, num_docs, "left_semi"),
            ["doc_id"],
            ["text"],
            1,
        )
        # Materialize because bundles are only valid for the chunks produced by this evaluation.
        parts = materialize(self._column_parts(docs, Fraction(1), num_entries or 0))
        is_members_block = F.col("block") == MEMBERS_BLOCK
        threshold = self._threshold

        def reduce_chunk(cells: pa.Table, members: pa.Table) -> pa.Table:
            return reduce_rows(cells, members, threshold)

        cells = (
            parts.filter(~is_members_block)
            .groupBy("block")
            .applyInArrow(merge_columns, CELL_COLUMNS)
        )
        cogrouped = cells.groupBy("slab").cogroup(
            parts.filter(is_members_block).groupBy("slab")
        )
        return cogrouped.applyInArrow(reduce_chunk, ROW_COLUMNS)

    def _fill_buckets(self) -> DataFrame:
        """Return each bucket's candidate rows. Only ``tight`` rows can be the smaller of a pair."""
        min_overlap_ratio = self._threshold / (1 + self._threshold)
        members = self._matrix.select("doc_id", "size", F.inline("buckets"))
        members = members.withColumn(
            "tight", self._at_least("reach", min_overlap_ratio, 2 * F.col("size"))
        )
        bucket_stats = members.groupBy("bucket").agg(
            F.count("*").alias("rows"),
            F.min("size").alias("least"),
            F.max("tight").alias("any"),
        )
        members = lookup_join(
            members, bucket_stats.filter("rows > 1 AND any"), "bucket", "inner"
        )
        can_match = self._at_least(
            "reach", min_overlap_ratio, F.col("size") + F.col("least")
        )
        return members.filter(can_match).select("bucket", "rows", "doc_id", "tight")

    @staticmethod
    def _at_least(column_name: str, share: Fraction, total: Column) -> Column:
        return F.col(column_name) * share.denominator >= total * share.numerator

    def _crowded_members(self) -> DataFrame:
        return self._members.filter(F.col("rows") > self._block_rows)

    def _tiles_within(self) -> DataFrame:
        """Pack small buckets into shared tiles. Hash each row of an oversized one to two blocks."""
        num_blocks = F.ceil(F.col("rows") / self._block_rows)
        block_ids = [
            F.pmod(F.xxhash64("doc_id", "bucket", F.lit(salt)), num_blocks)
            for salt in (1, 2)
        ]
        assignments = self._members.withColumn(
            "block", F.explode(F.array_distinct(F.array(*block_ids)))
        )
        num_tiles = 2 * self._members.count() // self._block_rows + 1
        block_hash = F.xxhash64("bucket", "block")
        tile_id = F.when(2 * F.col("rows") > self._block_rows, block_hash).otherwise(
            F.pmod(block_hash, num_tiles)
        )
        return assignments.select(tile_id.alias("tile"), "doc_id")

    def _tiles_across(
        self, members: DataFrame, is_left: Column, is_right: Column
    ) -> DataFrame:
        """Create a tile for each pair of an ``is_left`` and an ``is_right`` block in a bucket."""
        grids = members.groupBy("bucket").agg(
            F.ceil(F.count_if(is_left) / self._block_rows).alias("height"),
            F.ceil(F.count_if(is_right) / self._block_rows).alias("width"),
        )
        members = lookup_join(
            members, grids.filter("height > 0 AND width > 0"), "bucket", "inner"
        )

        def replicate_side(
            condition: Column, hash_axis: str, explode_axis: str
        ) -> DataFrame:
            blocked = members.filter(condition).withColumn(
                hash_axis, F.pmod(F.xxhash64("doc_id"), F.col(hash_axis))
            )
            return blocked.withColumn(
                explode_axis, F.explode(F.sequence(F.lit(0), F.col(explode_axis) - 1))
            )

        assignments = replicate_side(is_left, "height", "width").union(
            replicate_side(is_right, "width", "height")
        )
        return assignments.selectExpr(
            "xxhash64(bucket, height, width) AS tile", "doc_id"
        )

    def _tiles_outside_cores(self, components: DataFrame) -> DataFrame:
        """Tile the pairs in each oversized bucket that are not both in its largest component."""
        members = materialize(
            with_component(self._crowded_members(), "doc_id", components, "part")
        )
        component_sizes = members.groupBy("bucket", "part").count()
        largest_components = component_sizes.groupBy("bucket").agg(
            F.max(F.struct("count", "part"))["part"].alias("core")
        )
        members = materialize(lookup_join(members, largest_components, "bucket"))
        is_tight = F.col("tight")
        outside_core = F.col("part") != F.col("core")
        return self._tiles_across(members, is_tight & outside_core, F.lit(True)).union(
            self._tiles_across(
                members, is_tight & ~outside_core, outside_core & ~is_tight
            )
        )

    def _forest(self, tiles: DataFrame) -> DataFrame:
        return self._multiply(tiles, tile_forest, "doc_id long, other_id long")

    def _multiply(self, tiles: DataFrame, kernel: Callable, schema: str) -> DataFrame:
        threshold = self._threshold

        def multiply_tile(tile: pa.Table) -> pa.Table:
            return kernel(tile, threshold)

        tile_rows = tiles.join(self._matrix.drop("buckets"), "doc_id")
        return tile_rows.groupBy("tile").applyInArrow(multiply_tile, schema)
