"""Jobs over the journals that earlier repair runs left: index and merge them, and
repair loans from what they record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.jobs.common import open_sources
from ledgerline.jobs.repairs import LOAN_KEY, carried_out
from ledgerline.repair import journals as RJ
from ledgerline.session import work_dir
from ledgerline.sources import journals as J


def ingest_audit_logs(spark: SparkSession, root: str) -> DataFrame:
    """Every recorded change of all journals, whatever their layout, as one table."""
    return J.ingest_audit_logs(J.stored_lines(open_sources(spark, root).repair_journal))


def repair_journals(spark: SparkSession, root: str) -> DataFrame:
    """Per loan number, what was last done to it and whether the target still shows it."""
    return RJ.journal_index(ingest_audit_logs(spark, root), open_sources(spark, root).tgt_loan)


def merge_audit_shards(spark: SparkSession, root: str) -> DataFrame:
    """Sharded journals merged into one per family and kind, in the run's work folder."""
    lines = J.stored_lines(open_sources(spark, root).repair_journal)
    return J.merge_audit_shards(lines, work_dir(spark, "merged-journals"))


def rekey_from_journal(spark: SparkSession, root: str) -> DataFrame:
    """Wrong loan numbers that a key backfill gave, with the right ones from its journal."""
    return RJ.rekey_from_journal(open_sources(spark, root).tgt_loan, ingest_audit_logs(spark, root))


def restore_links_from_journal(spark: SparkSession, root: str, dry_run: bool = False) -> DataFrame:
    """Application numbers that a status repair changed wrongly, restored from its journal."""
    loan, journal = open_sources(spark, root).tgt_loan, ingest_audit_logs(spark, root)
    changes = RJ.restore_links_from_journal(loan, journal, deleted=journal)
    return carried_out(loan, "loan", LOAN_KEY, changes, {"application_no": "restored_application_no"}, dry_run=dry_run)


def recover_wrong_deletes(spark: SparkSession, root: str) -> DataFrame:
    """The duplicate removal's journal compared with current loans and the market system."""
    src = open_sources(spark, root)
    return RJ.recover_wrong_deletes(src.tgt_loan, src.market_application, ingest_audit_logs(spark, root))
