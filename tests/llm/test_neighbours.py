"""Test graph-based nearest neighbour search against brute-force search."""

from math import inf, nan

import numpy as np

from stowline.llm import jobs, neighbours
from stowline.operators.frames import literal_frame
from tests.llm.support import with_conflicting_columns
from tests.support.data import assert_same_rows, rows_of


def make_embeddings_df(spark, rows):
    records = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows]
    df = literal_frame(spark, records, "vec_id long, embedding array<double>")
    return with_conflicting_columns(df)


def brute_force_neighbours(vectors, query_ids):
    for query_id in query_ids:
        distances = np.sqrt(((vectors - vectors[query_id]) ** 2).sum(axis=1))
        nearest_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")[:11]
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, distances[vec_id])
            for rank, vec_id in enumerate(nearest_ids[:10], 1)
        )


def test_persisted_index_recall_with_dense_cluster_and_duplicates(spark, tmp_path):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(4500, 32))
    vectors[::3] = vectors[0]
    vectors[1::9] = vectors[1] + rng.normal(0, 1e-4, (500, 32))
    embeddings = make_embeddings_df(spark, enumerate(vectors.tolist()))
    neighbours.build_index(embeddings, shard_rows=1600).write.parquet(
        str(tmp_path / "index")
    )
    index = spark.read.parquet(str(tmp_path / "index"))
    queries = embeddings.filter("vec_id % 20 = 0")
    assert sorted(vec_id for row in rows_of(index) for vec_id in row.ids) == list(
        range(4500)
    )

    exact_df = neighbours.search_brute_force(index, queries)
    assert_same_rows(
        rows_of(exact_df), list(brute_force_neighbours(vectors, range(0, 4500, 20)))
    )
    approx_df = neighbours.search(index, queries, beam=40, block_rows=100)
    assert neighbours.compute_recall(approx_df, exact_df) > 0.97


def test_skips_empty_shards_and_blocks(spark):
    vectors = np.random.default_rng(1).normal(size=(14, 3))
    embeddings = make_embeddings_df(spark, enumerate(vectors.tolist()))
    result = neighbours.search(
        neighbours.build_index(embeddings, shard_rows=1), embeddings, block_rows=1
    )
    assert_same_rows(rows_of(result), list(brute_force_neighbours(vectors, range(14))))


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 1.0]]
    embeddings = [
        (1, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (2, [1.0, -2.0]),
        (4, [1.0]),
    ]
    embeddings = make_embeddings_df(
        spark, [*embeddings, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    )
    result = neighbours.search(
        neighbours.build_index(embeddings), embeddings.filter("vec_id NOT IN (2, 3)")
    )
    assert_same_rows(rows_of(result), [(1, 1, 2, 2.0), (1, 2, 3, 2.0)])
    assert neighbours.search(
        neighbours.build_index(embeddings.limit(0)), embeddings
    ).isEmpty()


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = sorted(rows_of(jobs.read(spark, sample_dir, "embeddings")))
    vectors = np.array([row.embedding for row in rows])
    expected = list(
        brute_force_neighbours(vectors, range(0, len(rows), jobs.QUERY_STEP))
    )
    assert_same_rows(rows_of(jobs.nearest_vectors(spark, sample_dir)), expected)
