"""Validate integrity constraints that a database would enforce but files do not.

Every rule is evaluated on row counts per key, in the validated table (`n_rows`) and in a related table
(`n_related`). All rules therefore share one scan per table and one aggregation, and partial aggregation
reduces a skewed key to a count before the shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lendgauge.functions.arithmetic import count_sum
from lendgauge.functions.columns import aliased_columns, explode_structs, named_struct
from lendgauge.functions.literals import is_in, literal, create_literal_df
from lendgauge.operators.shaping import union_by_name


@dataclass(frozen=True)
class Rule:
    """A constraint on `table.column`.

    Attributes:
        key: SQL expression for the grouping key of `table`.
        violations: SQL expression that counts a group's violations from its `key`, `n_rows` and `n_related`.
        related: the name of a related table and the SQL expression for its key.
    """

    kind: str
    table: str
    column: str
    key: str
    violations: str
    related: tuple[str, str] | None = None


def foreign_key(table: str, column: str, parent: str) -> Rule:
    """Require each non-null value to exist in the column of the same name in `parent`."""
    orphan_count = "if(key is not null and n_related = 0, n_rows, 0)"
    return Rule("reference", table, column, column, orphan_count, (parent, column))


def unique(table: str, column: str, within: Sequence[str] = ()) -> Rule:
    """Require non-null values to be unique per `within` group; each row after the first is a violation."""
    key = (
        f"nvl2({column}, to_json(struct({', '.join([*within, column])})), null)"
        if within
        else column
    )
    return Rule("unique", table, column, key, "if(key is not null, n_rows - 1, 0)")


def forbid(kind: str, table: str, column: str, condition: str) -> Rule:
    """Require that no row matches `condition`."""
    return Rule(kind, table, column, condition, "if(key = 'true', n_rows, 0)")


def one_of(table: str, column: str, allowed_values: Iterable[str]) -> Rule:
    """Require each non-null value to be in `allowed_values`."""
    return forbid(
        "domain", table, column, f"not {is_in(column, sorted(set(allowed_values)))}"
    )


def exactly_one(kind: str, table: str, column: str, child: str, condition: str) -> Rule:
    """Require each row to be referenced by exactly one row of `child` that matches `condition`."""
    related = (child, f"if({condition}, {column}, null)")
    return Rule(kind, table, column, column, "if(n_related != 1, n_rows, 0)", related)


def check_rules(tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """Evaluate `rules` and return one row per rule: `rule_kind`, `target`, the table's `n_rows`, `n_violations` and `ok`."""
    structs_by_table = defaultdict(list)
    for rule_id, rule in enumerate(rules):
        structs_by_table[rule.table].append(
            named_struct(
                rule=str(rule_id), key=f"string({rule.key})", is_related="false"
            )
        )
        if rule.related:
            table, key = rule.related
            structs_by_table[table].append(
                named_struct(rule=str(rule_id), key=f"string({key})", is_related="true")
            )
    key_counts = (
        union_by_name(
            tables[table].selectExpr(explode_structs(*structs))
            for table, structs in structs_by_table.items()
        )
        .groupBy("rule", "key")
        .agg(
            *aliased_columns(
                n_rows="count_if(not is_related)", n_related="count_if(is_related)"
            )
        )
    )

    violation_cases = " ".join(
        f"when {rule_id} then {rule.violations}" for rule_id, rule in enumerate(rules)
    )
    all_rule_ids = create_literal_df(
        key_counts.sparkSession,
        [(rule_id,) for rule_id in range(len(rules))],
        "rule int",
    )
    return (
        union_by_name([key_counts, all_rule_ids])
        .groupBy("rule")
        .agg(
            *aliased_columns(
                n_rows=count_sum("n_rows"),
                n_violations=count_sum(f"case rule {violation_cases} end"),
            )
        )
        .selectExpr(
            f"{literal([rule.kind for rule in rules])}[rule] as rule_kind",
            f"{literal([f'{rule.table}.{rule.column}' for rule in rules])}[rule] as target",
            "n_rows",
            "n_violations",
            "n_violations = 0 as ok",
        )
    )
