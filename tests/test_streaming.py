"""Streaming jobs survive stops and restarts: after all files have landed and
been processed, the sink equals the batch result exactly (as a multiset)."""

import time

from pyspark.sql import functions as F

from grantloom.operators import annotate as A
from grantloom.operators import links as L
from grantloom.streaming import jobs
from grantloom.tables import Tables


def _land(df, folder, parts, start=0):
    """Write ``df`` as ``parts`` separate files in ``folder``, one at a time."""
    bucketed = df.withColumn("_b", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for b in range(parts):
        (bucketed.where(F.col("_b") == b).drop("_b").coalesce(1)
         .write.mode("overwrite").parquet(f"{folder}/_tmp{start + b}"))
        import glob
        import os
        for f in glob.glob(f"{folder}/_tmp{start + b}/part-*.parquet"):
            os.replace(f, f"{folder}/part-{start + b:04d}.parquet")


def _stop_after_first_batch(query):
    deadline = time.time() + 120
    while time.time() < deadline and not query.recentProgress:
        time.sleep(0.2)
    query.stop()


def test_publication_edges_stream_restarts(spark, sf_small, scratch):
    t = Tables(spark, sf_small)
    links = t.publication_links
    first, second = links.where(F.col("pmid") % 2 == 0), links.where(F.col("pmid") % 2 == 1)
    landing = f"{scratch}/landing"
    _land(first, landing, 3)
    args = (spark, landing, t.grant_projects, f"{scratch}/edges", f"{scratch}/ckpt")
    q = jobs.start_publication_edges(*args, files_per_batch=1, available_now=False, processing_time="0 seconds")
    _stop_after_first_batch(q)
    jobs.start_publication_edges(*args, files_per_batch=1).awaitTermination()
    _land(second, landing, 2, start=10)
    jobs.start_publication_edges(*args).awaitTermination()
    jobs.start_publication_edges(*args).awaitTermination()  # nothing new: nothing added
    got = jobs.read_publication_edges(spark, f"{scratch}/edges")
    expected = L.publication_edges(links, t.grant_projects)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_abstract_mentions_stream_restarts(spark, sf_small, scratch):
    t = Tables(spark, sf_small)
    abstracts = t.grant_abstracts
    landing = f"{scratch}/landing"
    # Repeated rows land in different files to check they count once.
    _land(abstracts, landing, 3)
    args = (spark, landing, t.grant_projects, t.vocab_terms, t.stop_words, f"{scratch}/m", f"{scratch}/ckpt")
    q = jobs.start_abstract_mentions(*args, files_per_batch=1, available_now=False, processing_time="0 seconds")
    _stop_after_first_batch(q)
    _land(abstracts.limit(20), landing, 1, start=10)
    jobs.start_abstract_mentions(*args, files_per_batch=1).awaitTermination()
    got = jobs.read_abstract_mentions(spark, f"{scratch}/m")
    expected = (A.annotate_text(t.grant_projects, abstracts, t.vocab_terms, t.stop_words)
                .where("field = 'abstract'").select("application_id", "line_no", "token_start", "token_count",
                                                    "term"))
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_streamed_tables_may_be_files_or_folders(spark, sf_small, scratch):
    from grantloom.plans.streams import stream_publication_edges

    t = Tables(spark, sf_small)
    for name in ("grant_projects", "publication_links"):
        getattr(t, name).repartition(3).write.parquet(f"{scratch}/parts/{name}.parquet")
    expected = L.publication_edges(t.publication_links, t.grant_projects)
    for folder in (sf_small, f"{scratch}/parts"):
        found = stream_publication_edges(spark, folder)
        assert found.count() > 0 and found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
