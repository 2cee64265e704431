"""Land a source table with an evolving schema, using the contract version in effect for each batch."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cofferlake.functions.expressions import date_literal, to_columns, quoted
from cofferlake.functions.tokens import TokenKey
from cofferlake.ingest.change_logs import compute_batch_statuses, stage_batches
from cofferlake.operators.rows import create_literal_df, union_by_name
from cofferlake.operators.staging import materialise
from cofferlake.privacy.vault import Vault
from cofferlake.sources import storage
from cofferlake.sources.contracts import BATCH_COLUMNS, Contract
from cofferlake.sources.lake import BATCH_KEY, DRIFT_LOG, Lake


def _diff_schema(df: DataFrame, contract: Contract) -> dict[str, str]:
    """Map each column that differs from the contract to its kind of schema drift."""
    actual = dict(df.dtypes)
    expected = {
        f.name: f.dataType.simpleString()
        for f in StructType.fromDDL(storage.to_ddl(contract.log_columns))
    }
    return {
        name: (
            "additive"
            if name not in expected
            else "type_changed" if name in actual else "column_removed"
        )
        for name in expected | actual
        if expected.get(name) != actual.get(name)
    }


def _effective_version(versions: Sequence[Contract], date_expr: str) -> str:
    branches = (
        f"WHEN ({date_expr} < {date_literal(contract.in_force_from)}) IS NOT TRUE THEN {contract.version}"
        for contract in reversed(versions)
    )
    return f"CASE {' '.join(branches)} END"


def _detect_batch_drift(
    logs_by_path: Mapping[str, DataFrame],
    versions: Sequence[Contract],
    deliveries: DataFrame,
) -> DataFrame:
    """Return each batch's schema drift from its contract version. A missing contract counts as breaking drift."""
    drift_rows = [(path, -1, "*", "no_contract") for path in logs_by_path] + [
        (path, contract.version, *difference)
        for path, df in logs_by_path.items()
        for contract in versions
        for difference in _diff_schema(df, contract).items()
    ]
    differences = create_literal_df(
        deliveries.sparkSession, ["shape", "version", "column_name", "kind"], drift_rows
    )
    return (
        deliveries.selectExpr("*", "coalesce(contract_version, -1) AS version")
        .join(differences, ["shape", "version"])
        .selectExpr(
            *BATCH_KEY,
            "contract_version",
            "column_name",
            "kind",
            "kind != 'additive' AS is_breaking",
        )
        .distinct()
    )


def _validate_batches(
    logs_by_path: Mapping[str, DataFrame], versions: Sequence[Contract]
) -> tuple[DataFrame, DataFrame]:
    """Return ``(batches, drift)``, where each batch has its status and ``contract_version``."""
    header_exprs = (
        f"{quoted(versions[0].entity)} AS entity",
        *BATCH_COLUMNS,
        "updated_at",
    )
    headers = union_by_name(
        df.selectExpr(*header_exprs, f"{quoted(path)} AS shape")
        for path, df in logs_by_path.items()
    )
    version_expr = _effective_version(
        versions, "min(first_day) OVER (PARTITION BY batch_id)"
    )
    deliveries = headers.groupBy(*BATCH_KEY, "shape").agg(
        *to_columns(first_day="min(ingest_date)")
    )
    deliveries = materialise(
        deliveries.selectExpr("*", f"{version_expr} AS contract_version")
    )
    drift = _detect_batch_drift(logs_by_path, versions, deliveries)
    statuses = compute_batch_statuses(
        headers, drift.filter("is_breaking").selectExpr(*BATCH_KEY, "kind AS failure")
    )
    return (
        materialise(
            statuses.join(
                deliveries.select("batch_id", "contract_version").distinct(), "batch_id"
            )
        ),
        drift,
    )


def land_versioned(
    logs_by_path: Mapping[str, DataFrame],
    versions: Sequence[Contract],
    lake: Lake,
    vault: Vault,
    token_key: TokenKey,
) -> None:
    """Land one entity's change log, given as one DataFrame per source schema, keyed by path.

    Each batch is stored with the schema of the highest contract version in effect on its earliest ingest
    date. A missing column or changed type fails only that batch. Extra columns are dropped, and
    earlier batches are never rewritten for a new version.
    """
    lake.record_contract_versions(versions)
    versions = lake.contract_versions(versions[0])
    (batches, drift), entity, source = (
        _validate_batches(logs_by_path, versions),
        versions[0].entity,
        versions[0].source,
    )
    failed = lake.pending(source, batches.filter("status = 'failed'"))
    staged = [failed.selectExpr("*", "0L AS rows_landed", "0L AS rows_quarantined")]
    for contract in versions:
        if compatible_paths := [
            path
            for path, df in logs_by_path.items()
            if {"additive"} >= set(_diff_schema(df, contract).values())
        ]:
            logs = {
                entity: union_by_name(
                    logs_by_path[path].selectExpr(*contract.log_columns)
                    for path in compatible_paths
                )
            }
            valid_batches = batches.filter(
                f"contract_version = {contract.version} AND status = 'registered'"
            )
            paths = {entity: ", ".join(compatible_paths)}
            staged.append(
                stage_batches(
                    paths.get,
                    logs,
                    valid_batches,
                    lake,
                    token_key,
                    vault,
                    contracts={entity: contract},
                )
            )
    lake.record(DRIFT_LOG, source, drift)
    lake.register(source, union_by_name(df for df in staged if df is not None))
