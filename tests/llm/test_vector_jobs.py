import hashlib

from handlog.llm import jobs

SCHEMA = "vec_id long, embedding array<float>, label int"


def test_sums_and_digests(spark, tmp_path):
    """Nine vectors for eight clusters: the last two ids by hash share one, or two equal vectors do."""
    rows = [(i, [float(i)] * 64, i % 2 or None) for i in range(9)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = jobs.centroid_clusters(spark, str(tmp_path)).collect()
    assert len(found) == 9 and {r.inertia for r in found} == {sum(r.distance for r in found)}
    alone = next(r for r in found if sum(r.cluster == o.cluster for o in found) == 1)
    text = ",".join([str(1024 * alone.vec_id)] * 64)
    assert alone.centroid_sha256 == hashlib.sha256(text.encode()).hexdigest() and alone.cluster_inertia == 0
    coded = jobs.vector_codes(spark, str(tmp_path)).collect()
    assert {r.error for r in coded} == {0} and {r.label_error for r in coded} == {0}
    whole = ",".join(str(4096 * i) for _ in range(8) for i in range(9) for _ in range(8))
    assert {r.codebooks_sha256 for r in coded} == {hashlib.sha256(whole.encode()).hexdigest()}


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert jobs.centroid_clusters(spark, str(tmp_path)).count() == jobs.vector_codes(spark, str(tmp_path)).count() == 0
