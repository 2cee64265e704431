"""The token vault: the only table with cleartext identifiers, under a root of its own."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from threading import Event, Lock

from pyspark.sql import DataFrame, SparkSession

from cofferlake.functions.expressions import pushdown_barrier, to_columns, is_in, quoted
from cofferlake.functions.tokens import TokenKey, tokenise_value
from cofferlake.operators.joins import lookup_join
from cofferlake.operators.rows import (
    create_literal_df,
    first_row_per_key,
    union_by_name,
)
from cofferlake.operators.staging import (
    broadcast_if_small,
    cached,
    materialise_lookup_table,
    measure,
    iter_file_batches,
    new_scratch_path,
)
from cofferlake.privacy.token_ranges import (
    RANGE_COLUMNS,
    find_covering_ranges,
    compute_file_ranges,
)
from cofferlake.privacy.tokenise import (
    ENTITIES_WITH_IDENTIFIERS,
    extract_identifier_values,
)
from cofferlake.sources import storage
from cofferlake.sources.contracts import DATE, FLAG, ID, INSTANT, TEXT, Contract
from cofferlake.sources.extracts import Extracts
from cofferlake.sources.privacy_classes import with_privacy_classes

ENTRY_COLUMNS = {
    "token": TEXT,
    "raw_value": TEXT,
    "first_ingest_date": DATE,
    "first_entity": TEXT,
    "first_batch_id": TEXT,
    "first_column": TEXT,
}
ERASURE_COLUMNS = {
    "customer_id": ID,
    "token": TEXT,
    "is_shared": FLAG,
    "erased_at": INSTANT,
}
ACCESS_COLUMNS = {"purpose": TEXT, "requested": "BIGINT", "unresolved": "BIGINT"}

# Lookups that need more files than this fall back to a full scan instead of reading explicit paths.
MAX_NAMED_FILES = 10_000

_ENTRIES_CONTRACT = Contract(
    "vault", "vault", ("token",), ENTRY_COLUMNS, identifiers=("token", "raw_value")
)
_FILE_KEY = ["part", "file_name"]
_FILE_COLUMNS = dict.fromkeys(_FILE_KEY, TEXT)
_IS_LOAD_PART = "part LIKE 'load-%'"

logger = logging.getLogger(__name__)


def extract_cleartext_identifiers(
    extracts: Extracts, entities: Sequence[str] = ENTITIES_WITH_IDENTIFIERS
) -> DataFrame:
    """Return all identifiers in the entities' extracts, in the schema expected by ``Vault.add``."""
    return extract_identifier_values(
        {entity: extracts.table(entity) for entity in entities},
        "batch_id",
        "ingest_date",
    )


def build_first_seen_entries(sightings: DataFrame, key: TokenKey) -> DataFrame:
    """Build a vault entry from the first occurrence of each cleartext value.

    ``sightings`` is the output of ``extract_identifier_values``, including batch ID and ingest date.
    """
    first_seen = first_row_per_key(
        sightings, ["value"], "ingest_date, entity, batch_id, column_name"
    )
    return key.attach(first_seen).selectExpr(
        f"{pushdown_barrier(tokenise_value('value'))} AS token",
        "value AS raw_value",
        "ingest_date AS first_ingest_date",
        "entity AS first_entity",
        "batch_id AS first_batch_id",
        "column_name AS first_column",
    )


def summarise_entries(entries: DataFrame, key: TokenKey) -> DataFrame:
    """Count entries by first entity and column; ``mismatched`` entries are corrupt or use a different key."""
    return (
        key.attach(entries)
        .selectExpr(
            "first_entity",
            "first_column",
            f"token <=> {tokenise_value('raw_value')} AS is_sound",
        )
        .groupBy("first_entity", "first_column")
        .agg(*to_columns(entries="count(*)", mismatched="count_if(NOT is_sound)"))
    )


@dataclass(frozen=True)
class Vault:
    """Parquet store that maps tokens to cleartext values.

    Each load or erasure writes a new partition, sorted by token and split into files of bounded size.
    An index records each file's token range, so a lookup opens at most one file per token and partition,
    regardless of vault size. An erasure rewrites the affected files without the erased entries, then
    commits the new files in one small write, so a failure at any point causes no data loss.
    To order two concurrent loads, give the second an ``adds_after`` event to wait for.
    """

    spark: SparkSession
    root: str
    entries_per_file: int = 100_000
    adds_after: Event | None = None
    _writing: Lock = field(default_factory=Lock, repr=False, compare=False)

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> "Vault":
        """Open the vault at ``root``, or an empty one in shared scratch storage if no root is given."""
        return cls(spark, root or new_scratch_path(spark, "vault"))

    def entries(self) -> DataFrame:
        return with_privacy_classes(
            self._marked(self._read()).filter("is_in_use").selectExpr(*ENTRY_COLUMNS),
            _ENTRIES_CONTRACT,
        )

    def entries_near(self, tokens: DataFrame) -> DataFrame:
        """Return the entries of all active files that may contain the tokens, with their source file.

        Partitions with no index, because the writer failed or did not create one, are scanned in full.
        """
        candidate_files = find_covering_ranges(self._index(), tokens)
        indexed_partitions = storage.children(self.spark, f"{self.root}/index")
        return self._marked(
            self._read(candidate_files, set(self._parts()) - set(indexed_partitions))
        ).filter("is_in_use")

    def erasure_log(self) -> DataFrame:
        return storage.read_table(
            self.spark, f"{self.root}/erasure_log", ERASURE_COLUMNS
        )

    def access_log(self) -> DataFrame:
        return storage.read_table(
            self.spark,
            f"{self.root}/access_log",
            {**ACCESS_COLUMNS, "read_at": INSTANT},
        )

    def retired_files(self) -> DataFrame:
        """Return files no longer visible to readers, with their ``path``. They may still contain erased values."""
        retired = self._marked(self._files()).filter("NOT is_in_use").select(*_FILE_KEY)
        return retired.selectExpr(
            "*",
            f"concat({quoted(self._entries_path)}, '/part=', part, '/', file_name) AS path",
        )

    def copies_of(self, tokens: DataFrame) -> DataFrame:
        """Return one ``token`` row per stored copy of the given tokens, across active and retired files."""
        requested_tokens = materialise_lookup_table(tokens.distinct())
        stored_tokens = union_by_name(
            df.select("token")
            for df in (
                self.entries_near(requested_tokens),
                self._read(self.retired_files()),
            )
        )
        return stored_tokens.join(requested_tokens, "token", "left_semi")

    def resolve(self, tokens: DataFrame, purpose: str) -> tuple[DataFrame, int]:
        """Return the matching entries and the unresolved count, and log the access. ``tokens`` must be distinct."""
        requested_tokens, metrics = measure(tokens.select("token"), tokens="count(*)")
        requested_tokens = broadcast_if_small(requested_tokens, metrics["tokens"])
        resolved = (
            self.entries_near(requested_tokens)
            .join(requested_tokens, "token", "left_semi")
            .selectExpr(*ENTRY_COLUMNS)
        )
        resolved = resolved.join(self.erasure_log(), "token", "left_anti")
        unresolved_count = metrics["tokens"] - resolved.count()
        access_record = create_literal_df(
            self.spark,
            list(ACCESS_COLUMNS),
            [(purpose, metrics["tokens"], unresolved_count)],
        )
        with self._writing:
            self._append(
                access_record.selectExpr("*", "current_timestamp() AS read_at"),
                "access_log",
            )
        return with_privacy_classes(resolved, _ENTRIES_CONTRACT), unresolved_count

    def add(self, sightings: DataFrame, key: TokenKey) -> None:
        """Insert new values, skipping any that are already stored or were erased.

        A small load opens few files and filters them with a broadcast join, which avoids shuffling the vault.
        """
        if self.adds_after:
            self.adds_after.wait()
        with self._writing, cached(
            build_first_seen_entries(sightings, key)
        ) as incoming:
            if not storage.children(self.spark, self.root):
                self._write_part(incoming, "load")
                return
            incoming_count = incoming.count()
            tokens = broadcast_if_small(incoming.select("token"), incoming_count)
            known_tokens = union_by_name(
                df.select("token")
                for df in (self.entries_near(tokens), self.erasure_log())
            )
            duplicates, metrics = measure(
                known_tokens.join(tokens, "token", "left_semi").distinct(),
                tokens="count(*)",
            )
            if metrics["tokens"] < incoming_count:
                self._write_part(
                    incoming.join(
                        broadcast_if_small(duplicates, metrics["tokens"]),
                        "token",
                        "left_anti",
                    ),
                    "load",
                )

    def erase(self, subject_tokens: DataFrame) -> None:
        """Log the tokens, retire files containing any logged token, and delete retired files written by this run.

        Tokens are logged first and marked as purged last, so the next run can complete an interrupted erasure.
        An operator must delete files from earlier runs: the erasure is complete once ``retired_files`` is empty.
        """
        with self._writing:
            unlogged_tokens = subject_tokens.join(
                self.erasure_log(), ["customer_id", "token"], "left_anti"
            )
            log_records = storage.conform(
                unlogged_tokens.selectExpr("*", "current_timestamp() AS erased_at"),
                ERASURE_COLUMNS,
            )
            log_records, metrics = measure(log_records, tokens="count(*)")
            if metrics["tokens"]:
                log_records.write.mode("append").parquet(f"{self.root}/erasure_log")
            purged_tokens = storage.read_table(
                self.spark, f"{self.root}/purged", {"token": TEXT}
            )
            pending_tokens, metrics = measure(
                self.erasure_log().select("token").subtract(purged_tokens),
                tokens="count(*)",
            )
            if metrics["tokens"]:
                tokens_to_purge = broadcast_if_small(pending_tokens, metrics["tokens"])
                self._rewrite(
                    lookup_join(
                        self.entries_near(tokens_to_purge),
                        tokens_to_purge,
                        "token",
                        "left_semi",
                    ),
                    without=tokens_to_purge,
                )
                pending_tokens.write.mode("append").parquet(f"{self.root}/purged")
            self._remove_retired()

    def compact(self) -> None:
        """Merge all partitions except the largest.

        Each partition spans the full token range, so every lookup has to open a file in each one.
        """
        with self._writing:
            active_files = self._marked(self._files()).filter("is_in_use")
            largest_partitions = (
                active_files.groupBy("part")
                .sum("length")
                .orderBy("sum(length)", "part", ascending=False)
                .take(3)
            )
            if len(largest_partitions) > 2:
                self._rewrite(
                    active_files.filter(
                        f"part != {quoted(largest_partitions[0].part)}"
                    ),
                    without=self.erasure_log(),
                )
                self._remove_retired()

    @property
    def _entries_path(self) -> str:
        return f"{self.root}/entries"

    def _parts(self) -> list[str]:
        return [
            name
            for name in storage.children(self.spark, self._entries_path)
            if name.startswith("part=")
        ]

    def _files(self) -> DataFrame:
        """List all stored files and their ``length`` without opening them."""
        if not self._parts():
            return storage.empty_table(
                self.spark, {**_FILE_COLUMNS, "length": "BIGINT"}
            )
        files = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self._entries_path)
        )
        return files.selectExpr(
            "substr(split_part(path, '/', -2), 6) AS part",
            "_metadata.file_name",
            "length",
        )

    def _index(self) -> DataFrame:
        ranges = storage.read_table(
            self.spark, f"{self.root}/index", {**_FILE_COLUMNS, **RANGE_COLUMNS}
        )
        return self._marked(ranges).filter("is_in_use")

    def _read(
        self, files: DataFrame | None = None, full_partitions: Iterable[str] = ()
    ) -> DataFrame:
        """Read the given files and partitions (all files by default), tagging each row with its source file."""
        file_keys = (
            None
            if files is None
            else files.select(*_FILE_KEY).limit(MAX_NAMED_FILES + 1).collect()
        )
        is_full_scan = file_keys is None or len(file_keys) > MAX_NAMED_FILES
        paths = (
            self._parts()
            if is_full_scan
            else [
                *(f"part={partition}/{name}" for partition, name in file_keys),
                *full_partitions,
            ]
        )
        if not paths:
            return storage.empty_table(self.spark, {**ENTRY_COLUMNS, **_FILE_COLUMNS})
        reader = self.spark.read.schema(storage.to_ddl({**ENTRY_COLUMNS, "part": TEXT}))
        df = reader.option("basePath", self._entries_path).parquet(
            *(f"{self._entries_path}/{path}" for path in paths)
        )
        df = df.selectExpr("*", "_metadata.file_name")
        if file_keys is None or not is_full_scan:
            return df
        full_partition_rows = df.filter(
            is_in("'part=' || part", ["", *full_partitions])
        )
        return union_by_name(
            [df.join(files, _FILE_KEY, "left_semi"), full_partition_rows]
        )

    def _marked(self, df: DataFrame) -> DataFrame:
        """Add ``is_in_use``, which is false if the row's file was replaced or belongs to an uncommitted rewrite."""
        if not storage.exists(self.spark, f"{self.root}/rewrites"):
            return df.selectExpr("*", f"{_IS_LOAD_PART} AS is_in_use")
        rewrites = storage.read_table(
            self.spark, f"{self.root}/rewrites", {"rewrite": TEXT, **_FILE_COLUMNS}
        )
        file_count = rewrites.count()
        replaced_files = broadcast_if_small(rewrites, file_count)
        committed_partitions = broadcast_if_small(
            rewrites.groupBy(*to_columns(part="rewrite")).count(), file_count
        )
        joined = df.join(replaced_files, _FILE_KEY, "left").join(
            committed_partitions, "part", "left"
        )
        return joined.selectExpr(
            *df.columns,
            f"rewrite IS NULL AND ({_IS_LOAD_PART} OR count > 0) IS TRUE AS is_in_use",
        )

    def _append(self, df: DataFrame, table: str) -> None:
        """Append a small DataFrame as a single file so that its rows become visible atomically."""
        df.coalesce(1).write.mode("append").parquet(f"{self.root}/{table}")

    def _write_part(self, entries: DataFrame, kind: str) -> str:
        partition_path = storage.new_folder_path(self._entries_path, f"part={kind}")
        sorted_entries = (
            entries.selectExpr(*ENTRY_COLUMNS)
            .repartitionByRange("token")
            .sortWithinPartitions("token")
        )
        sorted_entries.write.option("maxRecordsPerFile", self.entries_per_file).parquet(
            partition_path
        )
        partition = partition_path.rpartition("=")[2]
        stored_tokens = storage.read_table(self.spark, partition_path, {"token": TEXT})
        ranges = compute_file_ranges(
            stored_tokens.selectExpr(
                "token", "_metadata.file_name", f"{quoted(partition)} AS part"
            ),
            _FILE_KEY,
        )
        ranges.coalesce(1).write.mode("append").partitionBy("part").parquet(
            f"{self.root}/index"
        )
        return partition

    def _rewrite(self, files: DataFrame, without: DataFrame) -> None:
        """Rewrite the files into a new partition, excluding the tokens in ``without``, and commit it."""
        files, metrics = measure(files.select(*_FILE_KEY).distinct(), files="count(*)")
        if metrics["files"]:
            partition = self._write_part(
                self._read(files).join(without, "token", "left_anti"), "rewrite"
            )
            self._append(
                files.selectExpr(f"{quoted(partition)} AS rewrite", *_FILE_KEY),
                "rewrites",
            )

    def _remove_retired(self) -> None:
        remaining_count = sum(
            not storage.remove_own_file(
                self.spark, f"{self._entries_path}/part={file.part}", file.file_name
            )
            for batch in iter_file_batches(
                self.retired_files(), "path", MAX_NAMED_FILES
            )
            for file in batch.collect()
        )
        if remaining_count:
            logger.warning(
                "%d retired files under %s are still to be removed",
                remaining_count,
                self.root,
            )


def get_or_create_vault(
    extracts: Extracts, key: TokenKey, root: str | None = None
) -> Vault:
    """Open the vault at ``root``, or create one from all identifiers in the extracts if no root is given."""
    vault = Vault.at(extracts.spark, root)
    if not root:
        vault.add(extract_cleartext_identifiers(extracts), key)
    return vault


def get_vault_entries(
    extracts: Extracts,
    key: TokenKey,
    root: str | None,
    entities: Sequence[str] = ENTITIES_WITH_IDENTIFIERS,
) -> DataFrame:
    """Read the vault entries at ``root``, or derive them from the entities' extracts if no root is given."""
    if root:
        return Vault(extracts.spark, root).entries()
    return build_first_seen_entries(
        extract_cleartext_identifiers(extracts, entities), key
    )


def get_counterparty_name_source(
    extracts: Extracts, key: TokenKey, root: str | None
) -> Vault | DataFrame:
    """Return the name source for screening: the vault at ``root`` if given, otherwise entries built from payments."""
    return (
        Vault(extracts.spark, root)
        if root
        else get_vault_entries(extracts, key, None, ["payments"])
    )
