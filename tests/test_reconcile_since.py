"""Stored user tables against source: reconciling twice changes nothing, and replayed edges are no longer missing."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import data_dir
from ledgerline.builders import targets as T
from ledgerline.jobs.audits import validate_identity_edges
from ledgerline.jobs.common import expected_user_tables, open_sources


def test_user_tables_read_users_that_are_built_once(spark):
    built = expected_user_tables(open_sources(spark, data_dir("sf0.001")))
    read = {path.rsplit("/", 2)[-1] for table in built.values() for path in table.inputFiles()}
    assert not {"market_user.parquet", "log_user_password.parquet", "user_data.parquet", "vt_token_cache.parquet"} & read


def test_replaying_the_listed_applications_adds_all_missing_edges(spark):
    root = data_dir("sf0.001")
    src, key = open_sources(spark, root), T.TARGET_KEYS["id_mapping"]
    missing = validate_identity_edges(spark, root)
    assert missing.count() > missing.select(*key).distinct().count() > 0, "an edge of two applications gives two rows"
    listed = src.market_application.join(missing.select(F.col("source_id").alias("id")).distinct(), on="id", how="left_semi")
    replayed = T.build_id_mapping(src, src.vt_token_cache, listed).rows.select(*key)
    assert missing.join(replayed, on=key, how="left_anti").count() == 0
