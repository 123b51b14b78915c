import zlib

from pyspark.sql import functions as F

from tripmart.llm.hash_tree import Shard, grown_tree, place, sharded_documents


def test_documents_get_gapless_slots(spark, documents, no_documents, as_folder):
    got = sharded_documents(spark, as_folder(documents)).collect()
    text = {r.doc_id: (r.text or "").encode() for r in documents.collect()}
    assert {r.doc_id: (r["size"], r.text_crc32) for r in got} == {d: (len(t) + 1, zlib.crc32(t)) for d, t in text.items()}
    for shard in range(8):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r.grown_shard in (r.shard, 8) for r in got)


def test_empty_table(spark, no_documents, as_folder):
    assert sharded_documents(spark, as_folder(no_documents)).count() == 0


def test_shares_follow_weights_and_moves_stay_in_changed_subtrees(spark):
    keys = spark.range(40_000).withColumn("id", F.when(F.col("id") > 0, F.col("id")))
    tree = [Shard("r1", "a", 0, 1), Shard("r1", "a", 1, 3), Shard("r1", "b", 2, 2), Shard("r2", "c", 3, 2), Shard("r2", "d", 4, 0)]
    # Weight moves from shard 1 to shard 0; no total above their rack changes.
    shifted = [tree[0]._replace(weight=3), tree[1]._replace(weight=1), *tree[2:]]
    got = keys.select(place(F.col("id"), tree).alias("old"), place(F.col("id"), shifted).alias("new"))
    share = {r.old: r["count"] / 40_000 for r in got.groupBy("old").count().collect()}
    assert set(share) == {0, 1, 2, 3}
    for shard, weight in ((0, 1), (1, 3), (2, 2), (3, 2)):
        assert abs(share[shard] - weight / 8) < 0.01
    moves = {(r.old, r.new) for r in got.filter("old != new").distinct().collect()}
    assert moves == {(1, 0)}


def test_each_further_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(20_000)
    for n in (8, 9, 12):
        moved = keys.select(place(F.col("id"), grown_tree(n)).alias("old"), place(F.col("id"), grown_tree(n + 1)).alias("new"))
        moved = moved.filter("old != new")
        assert {r.new for r in moved.select("new").distinct().collect()} == {n}
        assert abs(moved.count() - 20_000 / (n + 1)) < 250
