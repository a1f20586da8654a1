"""Apply delivered change files to the register as they arrive.

Raw change lines land as Parquet files, one file per delivery.  Each
micro-batch validates its lines (as the batch ingest does), writes the invalid
ones to ``quarantine`` and one winning record per uid (greatest extract time, then
line number, then file name) to ``changes``.  It reads nothing else, so its cost
does not grow with the register.  Every write is keyed by the batch id and
replaced on a retry, so each delivered line is applied exactly once however the
job is stopped and restarted.

The current register is the base merged with the changes since.  :meth:`compact
<RegisterChangeStream.compact>` writes that merge as the next version of the
table ``register`` and switches to it in one step, together with the number of the last
batch it holds; later reads start from there.  The base keeps the extract
time, line number and file name of each applied record, so a file that arrives after a
compaction with an older extract still changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from popreg.operators.deltas import winning_changes
from popreg.operators.persons import without_copies
from popreg.sources import deltas as src
from popreg.sources.tables import CITIZEN_COLUMNS, CITIZEN_TEXT_COLUMNS
from popreg.sources.versions import VersionedTable
from popreg.streaming.batches import adaptive, last_batch, read_batches, write_batch

_KEY = ["extracted_at", "line_no", "file_name"]
CHANGE_SCHEMA = T.StructType(
    [T.StructField("uid", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in CITIZEN_TEXT_COLUMNS]
    + [T.StructField("extracted_at", T.TimestampType()), T.StructField("line_no", T.IntegerType()),
       T.StructField("file_name", T.StringType())])


class RegisterChangeStream:
    """A streaming job keeping a register current.

    ``snapshot_path`` is the snapshot to start from (Parquet, repeated rows
    allowed), ``source_dir`` the folder where change files land and
    ``work_dir`` a folder, shared by the cluster, for the checkpoint and
    output tables.
    """

    def __init__(self, spark: SparkSession, snapshot_path: str, source_dir: str, work_dir: str):
        self.spark = spark
        self.snapshot_path = snapshot_path
        self.source_dir = source_dir
        self.work_dir = work_dir
        self.register = VersionedTable(spark, f"{work_dir}/register")

    # -- tables ---------------------------------------------------------------------------
    def quarantine(self) -> DataFrame:
        return read_batches(self.spark, f"{self.work_dir}/quarantine", src.QUARANTINE_SCHEMA)

    def snapshot(self) -> DataFrame:
        """The current register: one row per uid."""
        return self._merged().select(*CITIZEN_COLUMNS)

    def city_population(self) -> DataFrame:
        """Persons per address city of the current register."""
        return self.snapshot().groupBy("address_city").agg(F.count(F.lit(1)).alias("population"))

    def _base(self) -> tuple[DataFrame, int]:
        """The register to merge into, and the last batch it already holds."""
        record = self.register.latest()
        if record is not None:
            return self.register.read(), record["last_batch"]
        first = without_copies(self.spark.read.parquet(self.snapshot_path).select(*CITIZEN_COLUMNS))
        return first.select("*", *[F.lit(None).cast(CHANGE_SCHEMA[c].dataType).alias(c) for c in _KEY]), -1

    def _merged(self, through: int | None = None) -> DataFrame:
        base, applied = self._base()
        since = read_batches(self.spark, f"{self.work_dir}/changes", CHANGE_SCHEMA,
                             before=None if through is None else through + 1).filter(F.col("batch_id") > applied)
        changes = winning_changes(since, [*CITIZEN_TEXT_COLUMNS, *_KEY])
        # A change loses to a record of a later extract that a compaction has put into the base.
        held = base.filter(F.col("extracted_at").isNotNull()).select("uid", F.struct(*_KEY).alias("held"))
        late = changes.select("uid", F.struct(*_KEY).alias("new")).join(held, on="uid").filter("held >= new").select("uid")
        changes = changes.join(late, on="uid", how="left_anti")
        return base.join(changes.select("uid"), on="uid", how="left_anti").unionByName(changes)

    # -- the job --------------------------------------------------------------------------
    def compact(self) -> DataFrame:
        """Write the register with all complete batches as the new base; the new base.

        Without new batches since the last compaction the base stays as it is.
        The stream may run meanwhile: a batch that ends later is merged by the
        next compaction.
        """
        last = last_batch(self.spark, f"{self.work_dir}/changes")
        record = self.register.latest()
        if record is None or last > record["last_batch"]:
            self.register.replace(self._merged(through=last), last_batch=last)
        return self.register.read().select(*CITIZEN_COLUMNS)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        with adaptive(batch.sparkSession):
            classified = src.classify_lines(batch).persist()
            write_batch(src.quarantine(classified), f"{self.work_dir}/quarantine", batch_id)
            winners = winning_changes(src.records(classified), [*CITIZEN_TEXT_COLUMNS, *_KEY])
            write_batch(winners.select(*CHANGE_SCHEMA.names), f"{self.work_dir}/changes", batch_id)
            classified.unpersist()

    def start(self, files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
        lines = (self.spark.readStream.schema(src.RAW_DELTA_SCHEMA)
                 .option("maxFilesPerTrigger", files_per_batch).parquet(self.source_dir))
        writer = (lines.writeStream.foreachBatch(self._process)
                  .option("checkpointLocation", f"{self.work_dir}/checkpoint"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return writer.start()
