"""Column names and Spark SQL types of the lender's source tables."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendwright.functions.literals import identifier

Schema = Mapping[str, str]

LEDGER = {
    "loan_id": "string",
    "customer_id": "string",
    "loan_start_date": "date",
    "tenure": "int",
    "installment_num": "int",
    "loan_amt": "double",
    "due_amt": "double",
    "paid_amt": "double",
    "overdue_amt": "double",
    "balance": "double",
    "snapshot_date": "date",
}
ANNUITY_LEDGER = {"entry_id": "bigint"} | LEDGER

CLICK_MEASURES = tuple(f"fe_{number}" for number in range(1, 21))
CLICKSTREAM = {"customer_id": "string", "snapshot_date": "date"} | dict.fromkeys(
    CLICK_MEASURES, "int"
)

ATTRIBUTES = {
    "customer_id": "string",
    "full_name": "string",
    "age": "string",
    "ssn": "string",
    "occupation": "string",
    "snapshot_date": "date",
}

FINANCIALS = {
    "customer_id": "string",
    "annual_income": "string",
    "monthly_inhand_salary": "double",
    "num_bank_accounts": "int",
    "num_credit_card": "int",
    "interest_rate": "double",
    "num_of_loan": "string",
    "type_of_loan": "string",
    "delay_from_due_date": "int",
    "num_of_delayed_payment": "string",
    "changed_credit_limit": "string",
    "num_credit_inquiries": "int",
    "credit_mix": "string",
    "outstanding_debt": "string",
    "credit_utilization_ratio": "double",
    "credit_history_age": "string",
    "payment_of_min_amount": "string",
    "total_emi_per_month": "double",
    "amount_invested_monthly": "string",
    "payment_behaviour": "string",
    "monthly_balance": "string",
    "snapshot_date": "date",
}

LEDGER_FEED = {
    "line_id": "bigint",
    "file_name": "string",
    "received_at": "timestamp",
    "line_text": "string",
}

PREDICTIONS = {
    "customer_id": "string",
    "snapshot_date": "date",
    "model_name": "string",
    "model_predictions": "float",
}

MODEL_BANK = {
    "model_name": "string",
    "model_kind": "string",
    "train_date": "date",
    "intercept": "double",
    "inputs": (
        "array<struct<input_no:int,feature:string,category:string,"
        "fill:double,center:double,spread:double,weight:double>>"
    ),
    "nodes": (
        "array<struct<tree_no:int,node_no:int,input_no:int,threshold:double,"
        "yes_node:int,no_node:int,missing_node:int,leaf:double>>"
    ),
}

EXTRACTS = {
    "loan_ledger": LEDGER,
    "clickstream": CLICKSTREAM,
    "customer_attributes": ATTRIBUTES,
    "customer_financials": FINANCIALS,
}
INPUT_TABLES = EXTRACTS | {
    "annuity_ledger": ANNUITY_LEDGER,
    "ledger_feed": LEDGER_FEED,
    "model_scores": PREDICTIONS,
    "model_bank": MODEL_BANK,
}


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"{identifier(name)} {dtype}" for name, dtype in schema.items())


def small_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame, such as one of fitted values. Uses Arrow so its plan needs no Python workers."""
    struct = StructType.fromDDL(to_ddl(schema))
    table = pa.Table.from_pylist(
        [dict(zip(schema, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)
