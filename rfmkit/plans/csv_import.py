"""Imports a growing folder of CSV exports into the cleaned data set.

Every file is taken up once.  A run finds the files that no earlier run has
finished, cleans their lines and merges them into the stored ones, where a line that
several files share is held once.  Only then does it enter the files in the ledger, so a
run that breaks off is repeated by the next one: lines merged before the break are
recognised, and quarantined lines and counts of a run without a ledger entry don't count.

Under the output folder:

* ``clean_lines``: the cleaned data set, by month;
* ``quarantine`` and ``file_counts``: malformed lines, and lines read, skipped and
  quarantined per file, a folder for each run;
* ``ledger``: the imported files and their runs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmkit.plans.incremental import CleanLineStore
from rfmkit.schema import CLEAN_LINE_SCHEMA, LINE_COLUMNS
from rfmkit.sources.csv_lines import parse_csv_lines, read_csv_files
from rfmkit.workspace import new_work_dir, path_exists

LEDGER = "path string, run string"


class CsvImport:
    """The import of one folder of exports, with its results in another folder."""

    def __init__(self, spark: SparkSession, exports: str, output_dir: str):
        self.spark = spark
        self.exports = exports.rstrip("/")
        self.base = output_dir.rstrip("/")
        self.store = CleanLineStore(spark, f"{self.base}/clean_lines")

    def ledger(self) -> DataFrame:
        """Imported files: path and run."""
        path = f"{self.base}/ledger"
        return self.spark.read.schema(LEDGER).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], LEDGER)

    def new_files(self) -> list[str]:
        """Paths of exports, in the folder or below it, that aren't in the ledger.  Contents aren't read."""
        listed = self.spark.read.format("binaryFile").option("recursiveFileLookup", True).load(self.exports).select("path")
        return sorted(r["path"] for r in listed.join(self.ledger(), "path", "left_anti").collect())

    def run(self) -> int:
        """Imports all new files and returns their number.  Without new files nothing is written."""
        files = self.new_files()
        if not files:
            return 0
        run = uuid.uuid4().hex[:12]
        parsed = parse_csv_lines(read_csv_files(self.spark, files), f"{new_work_dir(self.spark, 'csv-import')}/split_lines")
        parsed.quarantine.write.parquet(f"{self.base}/quarantine/run={run}")
        parsed.file_counts.write.parquet(f"{self.base}/file_counts/run={run}")
        self.store.merge(parsed.lines.select(*LINE_COLUMNS, F.lit(run).alias("batch")))
        # One file, so that either every export of the run is entered or none.
        self.spark.createDataFrame([(f, run) for f in files], LEDGER).coalesce(1).write.mode("append").parquet(f"{self.base}/ledger")
        return len(files)

    def _finished(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.base}/{name}").join(self.ledger().select("run").distinct(), "run", "left_semi").drop("run")

    def lines(self) -> DataFrame:
        """The cleaned data set; empty before the first run with a clean line."""
        if not path_exists(self.spark, self.store.path):
            return self.spark.createDataFrame([], CLEAN_LINE_SCHEMA)
        return self.store.lines()

    def quarantine(self) -> DataFrame:
        """Malformed lines: file_name, line_no, line, reason."""
        return self._finished("quarantine")

    def file_counts(self) -> DataFrame:
        """Lines read, skipped, quarantined and taken over for every imported file."""
        return self._finished("file_counts")
