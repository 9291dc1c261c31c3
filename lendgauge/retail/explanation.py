"""Explain rule-based scores, including missing ones, and backtest how well the rules predict missed payments."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from lendgauge.functions.columns import (
    column_mapping,
    aliased_columns,
    explode_structs,
    named_struct,
)
from lendgauge.functions.literals import literal
from lendgauge.retail.criteria import CRITERIA
from lendgauge.retail.scorecard import (
    CRITERION_WEIGHTS,
    OPTIONAL_CRITERION,
    combine_points,
    customer_points,
)
from lendgauge.retail.servicing import get_disbursed_loans
from lendgauge.retail.tables import APPLICATIONS, PAYMENTS, RetailTables, filter_as_of

# Added to every band's good and bad counts to keep the weight of evidence finite when either count is zero.
SMOOTHING = 0.5

_POINTS = [metric for metrics in CRITERIA.values() for metric in metrics]


def explain_scores(
    tables: RetailTables, as_of: date, weights: Mapping[str, int] = CRITERION_WEIGHTS
) -> DataFrame:
    """Return one row per customer and metric with its points, weight and contribution to the composite score.

    Points are null when the customer has no data for the criterion, and `blocks_score` flags whether that prevents
    scoring. The customer id is the only personal identifier in the output.
    """
    passthrough_columns = [*_POINTS, *(f"has_{criterion}" for criterion in CRITERIA)]
    scores = combine_points(
        customer_points(tables, as_of), weights, passthrough_columns
    )
    metrics = (
        named_struct(
            metric=literal(metric),
            criterion=literal(criterion),
            points=f"if(has_{criterion}, {metric}, null)",
            percent=literal(weights[criterion] / len(rules)),
        )
        for criterion, rules in CRITERIA.items()
        for metric in rules
    )
    total_weight = f"({sum(weights.values())} - if(has_{OPTIONAL_CRITERION}, 0, {weights[OPTIONAL_CRITERION]}))"
    weight = (
        f"if(points is null or score_value is null, null, percent / {total_weight})"
    )
    return scores.selectExpr("*", explode_structs(*metrics)).selectExpr(
        "customer_id",
        "metric",
        "criterion",
        "points",
        f"points is null and criterion != {literal(OPTIONAL_CRITERION)} as blocks_score",
        f"{weight} as weight",
        f"{weight} * points as contribution",
        "score_value",
        "risk_grade",
    )


def unscored_customers(explanations: DataFrame) -> DataFrame:
    """Return unscored customers with their missing required criteria as a sorted `absent_criteria` array."""
    aggs = aliased_columns(absent_criteria="sort_array(collect_set(criterion))")
    return explanations.filter("blocks_score").groupBy("customer_id").agg(*aggs)


def backtest(
    tables: RetailTables, score_date: date, observation_end: date
) -> DataFrame:
    """Compute the default rate, weight of evidence and information value for the grade and each metric's points.

    Customers are scored on data as of `score_date`. The sample is the scored customers with a payment due after that
    date and on or before `observation_end`. They are labelled bad if they missed any of those payments.
    """
    outcomes = (
        tables[PAYMENTS]
        .filter(
            f"due_date > {literal(score_date)} and due_date <= {literal(observation_end)}"
        )
        .groupBy("application_id")
        .agg(*aliased_columns(is_bad="any(status = 'missed')"))
        .join(get_disbursed_loans(tables[APPLICATIONS]), "application_id")
        .groupBy("customer_id")
        .agg(*aliased_columns(is_bad="any(is_bad)"))
    )
    scores = combine_points(
        customer_points(filter_as_of(tables, score_date), score_date), carry=_POINTS
    )
    bands = (
        named_struct(item=literal(item), band=f"string({item})")
        for item in ("risk_grade", *_POINTS)
    )

    def smoothed_share(count_expr: str) -> str:
        return f"({count_expr} + {literal(SMOOTHING)}) / sum({count_expr} + {literal(SMOOTHING)}) over (partition by item)"

    return (
        scores.filter("score_value is not null")
        .join(outcomes, "customer_id")
        .selectExpr("is_bad", explode_structs(*bands))
        .groupBy("item", "band")
        .agg(*aliased_columns(n="count(*)", n_bad="count_if(is_bad)"))
        .withColumns(
            column_mapping(
                good=smoothed_share("n - n_bad"), bad=smoothed_share("n_bad")
            )
        )
        .selectExpr(
            "item",
            "band",
            "n",
            "n_bad",
            "n_bad / n as bad_rate",
            "ln(good / bad) as woe",
            "sum((good - bad) * ln(good / bad)) over (partition by item) as information_value",
        )
    )
