"""Find the lowest matching set ids for each query set by joining on signatures.

A query shares a signature with each of its matches. If the signature guarantees a match
(``is_certain``), its first few candidates serve all queries at once. Otherwise candidates are
verified in id order, in growing batches, until none of the rest could enter the query's result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.operators.frames import lookup_join, top_n_per_group
from stowline.operators.ordered import count_before, with_grouped_running_aggregates
from stowline.operators.pairs import tiled_join
from stowline.scratch import materialize

# Candidates per signature in the first batch, and the factor by which the search depth then grows.
FIRST_DEPTH = 16
DEPTH_GROWTH = 8


@dataclass(frozen=True)
class OverlapSearch:
    """A search for matches between query sets (``seekers``) and candidate sets (``holders``).

    Both sides have the ``signature`` columns and ``is_certain``. ``seekers`` also has ``set_id``
    and ``needed``, the required overlap. ``holders`` has ``other_id``, ``reach`` (the maximum
    possible overlap) and ``holds_seekers`` (whether every query for the signature is also one of
    its candidates). ``prove`` filters distinct ``(set_id, other_id, needed)`` rows to true matches.
    """

    seekers: DataFrame
    holders: DataFrame
    signature: Sequence[str]
    prove: Callable[[DataFrame], DataFrame]
    count: int

    def lowest_matches(self) -> DataFrame:
        """Return ``(set_id, others)``: each query's ``count`` lowest matches, possibly including itself."""
        candidate = F.struct("other_id", "reach")
        first_batch = self._meet_first_holders(
            ~F.col("is_certain"), candidate, FIRST_DEPTH + 1
        )
        first_batch = materialize(
            first_batch.withColumn("upcoming", F.get("others.other_id", FIRST_DEPTH))
        )
        candidate_pairs = first_batch.select(
            "set_id", "needed", F.inline(F.slice("others", 1, FIRST_DEPTH))
        )
        certain_matches = self._meet_first_holders(
            F.col("is_certain"), F.col("other_id"), self.count
        )
        matches = self._with_proven(certain_matches, candidate_pairs)
        pending = first_batch.filter("upcoming IS NOT NULL")
        return (
            matches
            if pending.isEmpty()
            else self._deeper_steps(materialize(matches), pending)
        )

    def _deeper_steps(self, matches: DataFrame, pending: DataFrame) -> DataFrame:
        pending = self._unfinished(pending, matches)
        start = FIRST_DEPTH
        pending_signatures = pending.select(*self.signature).distinct()
        candidates = lookup_join(
            self.holders.filter("NOT is_certain"),
            pending_signatures,
            self.signature,
            "left_semi",
        )
        candidates = with_grouped_running_aggregates(
            candidates, self.signature, ["other_id"], depth=count_before()
        )
        candidates = materialize(candidates)
        while not pending.isEmpty():
            stop = start * DEPTH_GROWTH
            batch = candidates.filter(F.col("depth").between(start, stop - 1))
            matches = materialize(
                self._with_proven(matches, tiled_join(pending, batch, self.signature))
            )
            next_candidates = candidates.filter(F.col("depth") == stop).selectExpr(
                "*", "other_id AS upcoming"
            )
            pending = self._unfinished(
                lookup_join(pending, next_candidates, self.signature, "inner"), matches
            )
            start = stop
        return matches

    def _meet_first_holders(
        self, condition: Column, candidate: Column, depth: int
    ) -> DataFrame:
        """Join queries to their signature's first ``depth`` candidates, collected in ``others``.

        Signatures whose only candidate is the query itself are skipped.
        """
        first_candidates = top_n_per_group(
            self.holders.filter(condition), self.signature, ["other_id"], depth
        )
        candidate_lists = first_candidates.groupBy(*self.signature, "holds_seekers")
        candidate_lists = candidate_lists.agg(
            F.sort_array(F.collect_list(candidate)).alias("others")
        )
        candidate_lists = candidate_lists.filter(
            "size(others) > 1 OR NOT holds_seekers"
        )
        return lookup_join(
            self.seekers.filter(condition), candidate_lists, self.signature, "inner"
        )

    def _with_proven(self, matches: DataFrame, candidate_pairs: DataFrame) -> DataFrame:
        pairs = (
            candidate_pairs.filter("reach >= needed")
            .select("set_id", "other_id", "needed")
            .distinct()
        )
        new_matches = top_n_per_group(
            self.prove(pairs), ["set_id"], ["other_id"], self.count
        )
        match_lists = matches.select("set_id", "others").union(
            new_matches.select("set_id", F.array("other_id"))
        )
        merged_ids = F.sort_array(F.array_distinct(F.flatten(F.collect_list("others"))))
        return match_lists.groupBy("set_id").agg(
            F.slice(merged_ids, 1, self.count).alias("others")
        )

    def _unfinished(self, queries: DataFrame, matches: DataFrame) -> DataFrame:
        """Return the queries whose next candidate (``upcoming``) could still enter their result."""
        cutoffs = matches.select("set_id", F.get("others", self.count - 1).alias("bar"))
        pending = lookup_join(queries, cutoffs, "set_id").filter(
            "bar IS NULL OR upcoming < bar"
        )
        return materialize(pending.select("set_id", "needed", *self.signature))
