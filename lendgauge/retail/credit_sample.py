"""Read and parse labelled credit applications from headerless, whitespace-delimited text files."""

from pyspark.sql import DataFrame, SparkSession

from lendgauge.functions.arithmetic import map_by_threshold
from lendgauge.functions.columns import column_mapping
from lendgauge.operators.segments import bad_rates_by
from lendgauge.operators.shaping import select_with_barrier
from lendgauge.retail.measures import PRIME_AGE

# Zero-based field indexes. The class label is the last field: 1 is good and 2 is bad.
NUMBER_FIELDS = {"duration_months": 1, "amount": 4, "age": 12}
CODE_FIELDS = {"checking_balance": 0, "employment": 6, "installment_burden": 7}
CLASS_FIELD = 20

APPLICATION_COLUMNS = ["line_id", *NUMBER_FIELDS, "is_bad"]
_NUMBER_PATTERN = r"r'\A[0-9]{1,9}\z'"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into `line_id` and `raw_line` columns. The ids are unique but not consecutive."""
    return spark.read.text(path).selectExpr(
        "monotonically_increasing_id() as line_id", "value as raw_line"
    )


def parse_and_validate_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into typed fields. Invalid lines are flagged `quarantined` with their raw text and reject reason."""
    checks = [
        ("coalesce(n_fields, 0) = 0", "the line is empty"),
        (f"n_fields <= {CLASS_FIELD}", "the line has too few fields"),
        *(
            (f"{name} is null", f"{name} is not a number of up to nine digits")
            for name in NUMBER_FIELDS
        ),
        ("is_bad is null", "the class is neither 1 nor 2"),
    ]
    reason = (
        "case "
        + " ".join(
            f"when {condition} then '{message}'" for condition, message in checks
        )
        + " end"
    )
    numeric_exprs = {
        name: f"int(regexp_substr(get(fields, {index}), {_NUMBER_PATTERN}))"
        for name, index in NUMBER_FIELDS.items()
    }
    code_exprs = {name: f"get(fields, {index})" for name, index in CODE_FIELDS.items()}
    is_bad = (
        f"case get(fields, {CLASS_FIELD}) when '1' then false when '2' then true end"
    )
    tokenized = lines.withColumns(
        column_mapping(fields=r"regexp_extract_all(raw_line, r'\S+', 0)")
    )
    return (
        select_with_barrier(
            tokenized,
            lines.columns,
            **numeric_exprs,
            **code_exprs,
            is_bad=is_bad,
            n_fields="array_size(fields)",
        )
        .withColumns(column_mapping(reject_reason=reason))
        .withColumns(
            column_mapping(
                quarantined="reject_reason is not null",
                raw_line="nvl2(reject_reason, raw_line, null)",
            )
        )
        .drop("n_fields")
    )


def get_valid_records(lines: DataFrame) -> DataFrame:
    """Return the typed fields of the lines that pass validation."""
    return (
        parse_and_validate_lines(lines)
        .filter("not quarantined")
        .select(*APPLICATION_COLUMNS, *CODE_FIELDS)
    )


def default_rates(applications: DataFrame) -> DataFrame:
    """Compute default rates by checking balance, employment, instalment burden, distance from prime age, and amount."""
    factors = {
        **{name: name for name in CODE_FIELDS},
        "age_distance": map_by_threshold(
            f"abs(age - {PRIME_AGE})", [(16, "16+"), (11, "11-15"), (6, "6-10")], "0-5"
        ),
        "amount": map_by_threshold(
            "amount",
            [(6000, "6000+"), (3000, "3000-5999"), (1500, "1500-2999")],
            "<1500",
        ),
    }
    return bad_rates_by(applications, factors, "factor", "segment")
