"""Bring corrected exports into the fact table.

Loading goes by file name, so an export that was corrected and delivered again
under its old name is skipped.  Here the rows of such files are replaced, and
what they replace is kept in a history table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.operators import landing as L
from spendlake.operators.profile import reconcile_files
from spendlake.plans.ingest import run_load_time, stage_files
from spendlake.schema import FACT_SCHEMA
from spendlake.sources.facts import (LEDGER_SCHEMA, conform_to_facts, current_ledger, ledger_path, loaded_files, new_load_name, read_facts,
                                     read_loads, replace_loads, table_exists)
from spendlake.sources.landing import list_landing_dir


def replace_changed_files(spark: SparkSession, checks: DataFrame, file_rows: DataFrame, table: str, history: str, load_time: dt.datetime) -> list[str]:
    """Replace the rows of each loaded file whose content differs from ``file_rows``; the names of these files.

    ``checks`` tells which files can be read (``file_name``, ``status``), ``file_rows`` has their typed rows.  Files that
    are equal, unreadable or not loaded stay as they are.  Only the loads that hold a changed file are written anew, and
    the table changes in one step.  The replaced rows go to the folder ``history``.
    """
    compared = reconcile_files(checks, file_rows, read_facts(spark, table))
    names = sorted(r["file_name"] for r in compared.where("status = 'changed'").select("file_name").collect())
    if not names:
        return names
    # A list that is on the Spark driver already: sent to every executor, it leaves the facts where they are.
    changed = F.broadcast(spark.createDataFrame([(name,) for name in names], "source_file_name string"))
    loads = sorted(r["load"] for r in current_ledger(spark, table).join(changed, "source_file_name", "left_semi").select("load").distinct().collect())
    stored, name = read_loads(spark, table, loads), new_load_name()
    stored.join(changed, "source_file_name", "left_semi").select(*stored.columns).write.parquet(f"{history.rstrip('/')}/load={name}")
    fresh = L.stamp_provenance(file_rows, load_time).join(changed, "source_file_name", "left_semi")
    kept = stored.join(changed, "source_file_name", "left_anti")
    replace_loads(conform_to_facts(kept).unionByName(conform_to_facts(fresh)), table, loads, name)
    return names


def reload_changed_files(spark: SparkSession, landing_dir: str, table: str, history: str, load_time: dt.datetime | None = None) -> list[str]:
    """Replace the rows of every file in ``landing_dir`` that changed after it was loaded; the names of these files."""
    manifest = L.landing_manifest(list_landing_dir(spark, landing_dir))
    known = manifest.join(loaded_files(spark, table).select(F.col("source_file_name").alias("file_name")), "file_name", "left_semi")
    records, checks = stage_files(spark, known.select("file_name", "uri"))
    rows = L.conform(L.bind_fields(L.accepted_records(records, checks)))
    names = replace_changed_files(spark, checks, rows, table, history, load_time or run_load_time())
    records.unpersist()
    return names


def read_history(spark: SparkSession, table: str, history: str) -> DataFrame:
    """The rows that corrected files have replaced in ``table``, and the ``load`` that replaced them.

    What a run wrote that stopped before it changed the table is left out.
    """
    if not table_exists(spark, history):
        return spark.createDataFrame([], FACT_SCHEMA).withColumn("load", F.lit(""))
    done = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path(table)).where("replaces IS NOT NULL").select("load")
    return spark.read.schema(FACT_SCHEMA).parquet(history).join(done, "load", "left_semi")
