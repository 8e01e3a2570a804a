"""Parse and validate customer financials, and derive affordability features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwright.datamart.fences import Fences, compute_exact_fences
from lendwright.datamart.loan_types import (
    COUNT_COLUMNS,
    EXTRA_COUNTS_COLUMN,
    with_loan_counts,
)
from lendwright.functions.cleaning import (
    fill_unknown,
    null_if_placeholder,
    null_if_out_of_range,
)
from lendwright.functions.parsing import (
    safe_cast,
    parse_duration_years,
    parse_payment_behaviour,
    strip_underscores,
)
from lendwright.operators.columns import cast_to_schema, spread
from lendwright.sources.schemas import FINANCIALS

CLEAN_FINANCIALS_SCHEMA = {
    "customer_id": "string",
    "snapshot_date": "date",
    "annual_income": "float",
    "monthly_inhand_salary": "float",
    "num_bank_accounts": "int",
    "num_credit_card": "int",
    "interest_rate": "float",
    "num_of_loan": "int",
    "delay_from_due_date": "int",
    "num_of_delayed_payment": "int",
    "changed_credit_limit": "float",
    "num_credit_inquiries": "int",
    "credit_mix": "string",
    "outstanding_debt": "float",
    "credit_utilization_ratio": "float",
    "payment_of_min_amount": "string",
    "total_emi_per_month": "float",
    "amount_invested_monthly": "float",
    "monthly_balance": "float",
    "credit_history_age_years": "float",
    **dict.fromkeys(COUNT_COLUMNS, "int"),
    "spending_behaviour": "string",
    "payments_size": "string",
}
SILVER_FINANCIALS_SCHEMA = CLEAN_FINANCIALS_SCHEMA | {
    EXTRA_COUNTS_COLUMN: "map<string,int>"
}

NUMERIC_COLUMN_TYPES = {
    name: dtype
    for name, dtype in CLEAN_FINANCIALS_SCHEMA.items()
    if name in FINANCIALS and dtype in ("int", "float")
}
NON_NEGATIVE_COLUMNS = (
    "annual_income",
    "outstanding_debt",
    "credit_utilization_ratio",
    "total_emi_per_month",
    "amount_invested_monthly",
    "monthly_balance",
)
MAX_INTEREST_RATE = 100
CREDIT_MIX_PLACEHOLDER = "_"

# Heavy-tailed amounts, which models receive as log(1 + amount).
LOG_SCALED_COLUMNS = (
    "annual_income",
    "monthly_inhand_salary",
    "outstanding_debt",
    "total_emi_per_month",
    "amount_invested_monthly",
    "monthly_balance",
)
AFFORDABILITY_FEATURES = {
    "months12_to_annual_income_ratio": "try_divide(12D * monthly_inhand_salary, annual_income)",
    "emi_to_salary_ratio": "try_divide(double(total_emi_per_month), monthly_inhand_salary)",
    "debt_to_income": "try_divide(double(outstanding_debt), annual_income)",
    "disposable_income": "double(monthly_inhand_salary) - total_emi_per_month - amount_invested_monthly",
}
GOLD_FINANCIALS_SCHEMA = CLEAN_FINANCIALS_SCHEMA | dict.fromkeys(
    [*LOG_SCALED_COLUMNS, *AFFORDABILITY_FEATURES], "double"
)


def parse_numbers(financials: DataFrame) -> DataFrame:
    """Cast the numeric columns, first stripping surrounding underscores from string values."""
    string_columns = [
        name for name in NUMERIC_COLUMN_TYPES if FINANCIALS[name] == "string"
    ]
    stripped = financials.withColumns(
        {name: strip_underscores(name) for name in string_columns}
    )
    return stripped.withColumns(
        {
            name: safe_cast(name, FINANCIALS[name], dtype)
            for name, dtype in NUMERIC_COLUMN_TYPES.items()
        }
    )


def fit_fences(financials: DataFrame) -> Fences:
    """Compute exact outlier fences from raw financials."""
    return compute_exact_fences(parse_numbers(cast_to_schema(financials, FINANCIALS)))


def apply_financial_rules(financials: DataFrame, fences: Fences) -> DataFrame:
    """Parse the financial columns and set invalid values to null. Other columns pass through unchanged."""
    spending, payment_size = parse_payment_behaviour("payment_behaviour")
    return parse_numbers(financials).withColumns(
        {
            **{
                name: null_if_out_of_range(name)
                for name, dtype in NUMERIC_COLUMN_TYPES.items()
                if dtype == "float"
            },
            **{name: null_if_out_of_range(name, 0) for name in NON_NEGATIVE_COLUMNS},
            **{
                name: null_if_out_of_range(name, 0, fence.upper)
                for name, fence in fences.items()
            },
            "interest_rate": null_if_out_of_range(
                "interest_rate", 0, MAX_INTEREST_RATE
            ),
            "credit_mix": null_if_placeholder("credit_mix", CREDIT_MIX_PLACEHOLDER),
            "credit_history_age_years": parse_duration_years("credit_history_age"),
            "spending_behaviour": spending,
            "payments_size": payment_size,
        }
    )


def clean_financials(financials: DataFrame, fences: Fences | None = None) -> DataFrame:
    """Build the silver financials, one row per input row. Outlier fences are fitted on the input unless provided."""
    fences = fit_fences(financials) if fences is None else fences
    validated = apply_financial_rules(
        cast_to_schema(spread(financials), FINANCIALS), fences
    )
    return with_loan_counts(validated).selectExpr(*SILVER_FINANCIALS_SCHEMA)


def financial_features(silver: DataFrame) -> DataFrame:
    """Build the gold financial features. Ratios are computed before log scaling."""
    return silver.withColumns(
        {
            "changed_credit_limit": F.expr("coalesce(changed_credit_limit, 0F)"),
            **{
                name: fill_unknown(name)
                for name in ("credit_mix", "spending_behaviour", "payments_size")
            },
            **{
                name: F.expr(formula)
                for name, formula in AFFORDABILITY_FEATURES.items()
            },
            **{name: F.expr(f"log1p({name})") for name in LOG_SCALED_COLUMNS},
        }
    ).selectExpr(*GOLD_FINANCIALS_SCHEMA, EXTRA_COUNTS_COLUMN)
