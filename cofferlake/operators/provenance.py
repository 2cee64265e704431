"""Column-level lineage: trace each column back to its source columns.

A source column declares its origin in Spark column metadata. Spark preserves metadata through renames and
joins, but drops it in expressions and keeps only the first branch's in a union. Lineage is therefore derived
from the analysed plan, which triggers no Spark job. It tracks value dependencies and, optionally, the join keys
used to look values up. Columns used only for filtering or sorting are not treated as origins.
"""

import json
import re
from collections.abc import Collection, Iterable, Mapping
from typing import Any, NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cofferlake.concurrency import compute_once

AGGREGATED, COUNTED = "aggregated", "counted"

_ORIGINS, _STEP = "origins", "step"
_CONSTANT_PLAN_NODES = (
    "LocalRelation",
    "OneRowRelation",
    "Range",
    "ResolvedInlineTable",
)

# Plan nodes that define new columns, mapped to the accessor for those expressions, which come last in the output.
_EXPRESSION_ACCESSORS = {
    "Project": "projectList",
    "Aggregate": "aggregateExpressions",
    "Window": "windowExpressions",
}


class Origin(NamedTuple):
    """A source column, its classification label, and the reducing ``steps`` (such as aggregation) applied since."""

    source: str
    label: str
    steps: frozenset[str] = frozenset()

    def after(self, *steps: str) -> "Origin":
        return self._replace(steps=self.steps.union(steps))


# The origin of counts and positions, and the label for stored columns with no declared origin.
ROW_COUNT_ORIGIN = Origin("rows", "", frozenset([AGGREGATED, COUNTED]))
UNCLASSIFIED = "unclassified"


def origins_to_metadata(origins: Iterable[Origin]) -> dict[str, list[str]]:
    """Serialise origins as column metadata."""
    return {
        _ORIGINS: sorted(
            "|".join([source, label, *sorted(steps)])
            for source, label, steps in origins
        )
    }


def origins_from_metadata(metadata: Mapping[str, Any]) -> set[Origin]:
    parts = (text.split("|") for text in metadata.get(_ORIGINS, ()))
    return {Origin(source, label, frozenset(steps)) for source, label, *steps in parts}


def with_metadata(df: DataFrame, metadata_by_column: Mapping[str, dict]) -> DataFrame:
    """Replace the metadata of the given columns, leaving the data unchanged."""
    return df.select(
        *(
            col(name).alias(name, metadata=metadata_by_column.get(name))
            for name in df.columns
        )
    )


def tag_lineage_step(expression: str, name: str, step: str | None = None) -> Column:
    """Alias an expression and tag all of its origins with ``step``, which defaults to ``name``."""
    return F.expr(expression).alias(name, metadata={_STEP: step or name})


def exclude_from_lineage(expression: str, name: str) -> Column:
    """Alias an expression without propagating its origins. Use for columns that affect partitioning, never results."""
    return F.expr(expression).alias(name, metadata=origins_to_metadata(()))


def _plans_by_checkpoint(spark: SparkSession) -> JavaObject:
    """Return the checkpoint-to-plan map. Keys are weak references, so entries for unused checkpoints are evicted."""

    def create_weak_map() -> JavaObject:
        return spark._jvm.java.util.Collections.synchronizedMap(
            spark._jvm.java.util.WeakHashMap()
        )

    return compute_once(spark.sparkContext, _plans_by_checkpoint, create_weak_map)


def register_checkpoint_plan(checkpoint_df: DataFrame, source_df: DataFrame) -> None:
    """Record the plan that a checkpoint truncated, so lineage can be traced through it."""
    _plans_by_checkpoint(source_df.sparkSession).put(
        checkpoint_df._jdf.logicalPlan().rdd(), source_df._jdf.logicalPlan()
    )


def _ids(attributes: JavaObject) -> list[str]:
    return re.findall(r"#(\d+)[^#\0]*\0", attributes.mkString("", "\0", "\0"))


def _scala_seq_to_list(sequence: JavaObject) -> list[JavaObject]:
    return [sequence.apply(index) for index in range(sequence.size())]


class _ColumnDefinition(NamedTuple):
    """Describes how a plan node derives one column from its ``inputs``.

    ``field`` is set when extracting a field from a source array. ``keys`` are the join keys of a join's other side.
    """

    inputs: list[str]
    origins: Iterable[Origin] = ()
    steps: tuple[str, ...] = ()
    field: str | None = None
    keys: Collection[str] = ()

    def traced(
        self, input_origins: Mapping[str, set[Origin]], key_labels: Collection[str]
    ) -> set[Origin]:
        origins = set(self.origins).union(
            *(
                input_origins.get(expr_id, [Origin("?", UNCLASSIFIED)])
                for expr_id in self.inputs
            )
        )
        origins.update(
            origin
            for expr_id in self.keys
            for origin in input_origins[expr_id]
            if origin.label in key_labels
        )
        if self.field:
            parent_prefix = self.field.rpartition(".")[0] + "."
            origins = {
                origin
                for origin in origins
                if origin.source == self.field
                or not origin.source.startswith(parent_prefix)
            }
        return {origin.after(*self.steps) for origin in origins}


class _Step:
    """A node in an analysed plan. Its details are fetched lazily, only when a requested column depends on them."""

    def __init__(
        self, plan: JavaObject, checkpoints: JavaObject, key_labels: Collection[str]
    ):
        self.plan = plan
        self.checkpoints = checkpoints
        self.key_labels = key_labels
        self.kind = plan.nodeName()
        self.output = _ids(plan.output())

    def origins(self, positions: Iterable[int]) -> dict[int, set[Origin]]:
        """Return the origins of the output columns at the given positions."""
        if not (positions := list(positions)):
            return {}
        children = [
            self._step(child) for child in _scala_seq_to_list(self.plan.children())
        ]
        if not children:
            return self._of_table(positions)
        if self.kind == "Union":
            branches = [child.origins(positions) for child in children]
            return {
                position: set().union(*(branch[position] for branch in branches))
                for position in positions
            }
        definitions = {
            position: self._definition(position, children) for position in positions
        }
        required_ids = {
            expr_id
            for definition in definitions.values()
            for expr_id in (*definition.inputs, *definition.keys)
        }
        input_origins = {
            child.output[position]: origins
            for child in children
            for position, origins in child.origins(
                i for i, expr_id in enumerate(child.output) if expr_id in required_ids
            ).items()
        }
        return {
            position: definition.traced(input_origins, self.key_labels)
            for position, definition in definitions.items()
        }

    def _step(self, plan: JavaObject) -> "_Step":
        return _Step(plan, self.checkpoints, self.key_labels)

    def _of_table(self, positions: list[int]) -> dict[int, set[Origin]]:
        if (
            self.kind == "LogicalRDD"
            and (source_plan := self.checkpoints.get(self.plan.rdd())) is not None
        ):
            return self._step(source_plan).origins(positions)
        fields = json.loads(self.plan.schema().json())["fields"]
        default_origins = {
            i: (
                set()
                if self.kind in _CONSTANT_PLAN_NODES
                else {Origin(fields[i]["name"], UNCLASSIFIED)}
            )
            for i in positions
        }
        return {
            i: origins_from_metadata(fields[i]["metadata"]) or default_origins[i]
            for i in positions
        }

    def _definition(self, position: int, children: list["_Step"]) -> _ColumnDefinition:
        steps = (AGGREGATED,) if self.kind == "Aggregate" else ()
        if source := next(
            (child for child in children if self.output[position] in child.output), None
        ):
            adds_columns = self.kind == "Join" and len(self.output) > len(source.output)
            join_keys = (
                compute_once(self, "keys", lambda: set(_ids(self.plan.references())))
                if adds_columns
                else set()
            )
            return _ColumnDefinition(
                [self.output[position]],
                steps=steps,
                keys=join_keys.difference(source.output),
            )
        if self.kind == "Generate" and self._is_position(position):
            return _ColumnDefinition([], [ROW_COUNT_ORIGIN])
        if self.kind not in _EXPRESSION_ACCESSORS:
            return _ColumnDefinition(
                _ids(self.plan.references()), self._of_subqueries()
            )
        expressions = getattr(self.plan, _EXPRESSION_ACCESSORS[self.kind])()
        return self._named(
            expressions.apply(position - len(self.output) + expressions.size()), steps
        )

    def _named(self, alias: JavaObject, steps: tuple[str, ...]) -> _ColumnDefinition:
        """Build an alias's definition. Only explicit metadata is trusted, as inherited metadata may be incomplete."""
        expr = alias.child()
        metadata = json.loads(alias.metadata().json())
        expr_type = expr.nodeName()
        inputs = _ids(
            (
                expr.windowFunction() if expr_type == "WindowExpression" else expr
            ).references()
        )
        propagates_metadata = expr_type in ("AttributeReference", "GetStructField")
        if metadata and not (
            propagates_metadata and json.loads(expr.metadata().json()) == metadata
        ):
            if _ORIGINS in metadata:
                return _ColumnDefinition([], origins_from_metadata(metadata), steps)
            steps += (metadata[_STEP],) if _STEP in metadata else ()
        elif expr_type == "GetStructField":
            fields = [
                origin.source
                for origin in origins_from_metadata(metadata)
                if origin.source.count(".") > 1
            ]
            return _ColumnDefinition(
                inputs,
                self._of_subqueries(),
                steps,
                fields[0] if len(fields) == 1 else None,
            )
        if (
            expr_type == "AggregateExpression"
            and expr.aggregateFunction().nodeName() in ("Count", "CountIf")
        ):
            return _ColumnDefinition(
                inputs, [ROW_COUNT_ORIGIN, *self._of_subqueries()], (*steps, COUNTED)
            )
        return _ColumnDefinition(inputs, self._of_subqueries(), steps)

    def _is_position(self, position: int) -> bool:
        """Return whether a generated column is the position output of ``posexplode``."""
        is_first = self.output[position] == _ids(self.plan.generatorOutput())[0]
        return is_first and self.plan.generator().nodeName() == "PosExplode"

    def _of_subqueries(self) -> set[Origin]:
        """Return the origins of this node's subqueries. Every new column is assumed to depend on all of them."""

        def trace() -> set[Origin]:
            plans = _scala_seq_to_list(self.plan.subqueries())
            return set().union(*(self._step(plan).origins([0])[0] for plan in plans))

        return compute_once(self, "subqueries", trace)


def trace_column_origins(
    df: DataFrame, key_labels: Collection[str] = ()
) -> dict[str, set[Origin]]:
    """Return each column's origins; constants have none. Tracing is conservative, so uncertain origins are included.

    A looked-up value reveals information about its join key, so it inherits key origins with a label in ``key_labels``.
    """
    root_node = _Step(
        df._jdf.logicalPlan(), _plans_by_checkpoint(df.sparkSession), key_labels
    )
    return dict(
        zip(
            df.columns,
            root_node.origins(range(len(root_node.output))).values(),
            strict=True,
        )
    )
