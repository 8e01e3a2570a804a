"""Edge-case rows for every rule. All names, numbers and malformed strings are synthetic test data."""

from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lendwright.periods import add_months

START_DATE = date(2023, 9, 1)
CUSTOMER_IDS = (
    "ODD",
    "odd",
    " ODD ",
    "",
    "ODD\n_2020_01_01",
    "Ödd\U0001f600",
    "O'\"\\,${x}",
)

NUMERIC_STRINGS = (
    "__7__",
    " 7 ",
    "_ 7_",
    "+7",
    "-0.5",
    "7.9",
    "007",
    "1e3",
    "1e99",
    "NaN",
    "Infinity",
    "7f",
    "0x7",
)
NUMERIC_STRINGS += (
    "",
    "_",
    "7\n",
    "\t7",
    "٧",
    "7 7",
    "1_000",
    "2147483647",
    "2147483648",
    "0",
    "-1",
)
AGES = (
    "28_",
    "28__",
    "_28",
    " 28 _",
    "+28",
    "0",
    "1",
    "120.9",
    "121",
    "-0.5",
    "28_\n",
    "2e1",
    "9" * 30,
    "",
    None,
)
LOAN_LISTS = (
    "",
    ", ",
    "Auto Loan, ",
    " Auto Loan\t, and\nAuto Loan",
    "Auto Loan,Auto Loan",
    "Auto Loan and Boat Loan",
)
LOAN_LISTS += ("auto loan, Auto-Loan, and  Auto Loan", "Ａ, \U0001f600, Ａ", None)
CREDIT_HISTORY_AGES = (
    "0 Years and 0 Months",
    "4 Months, 1 Year",
    "3 Years",
    "3Years and 4 Months",
    "1\nYear 14 Months",
    "NA",
)
PAYMENT_BEHAVIOURS = (
    "low_spent_Tiny_value_payments",
    "High_spent_Small_value_payments\n",
    "_spent__value_payments",
    "",
    None,
)
CATEGORIES = (
    "",
    " ",
    "None",
    "Unknown",
    "Ａ",
    "\U0001f600",
    "It's \\ `${odd}`",
    "_______",
    "_",
    None,
)

FEED_LINE_TEMPLATE = "ODD_2023_09_01,ODD,2023-09-01,12,6,1200,100,0,{overdue},600,{day}"
FEED_LINES = [
    FEED_LINE_TEMPLATE.format(overdue=overdue, day="2024-03-01")
    for overdue in ("0", "300.5", "", "-1", "1.", " 1", "1e2")
]
FEED_LINES += [
    FEED_LINE_TEMPLATE.format(overdue="9" * digits, day="2024-04-01")
    for digits in (15, 16)
]
FEED_LINES += [
    FEED_LINE_TEMPLATE.format(overdue=1, day=day)
    for day in ("2024-02-30", "2024-3-1", "1899-12-31", "2200-12-31", "")
]
FEED_LINES += [
    FEED_LINE_TEMPLATE.format(overdue=1, day=day)
    for day in ("2024-03-01,", "2024-03-01\n", "2024-03-15")
]
FEED_LINES += [
    ",,,,,,,,,,",
    "NEW,NEW,,,,,,,,,2025-11-01",
    "A,B,,2147483648,,,,,,,2024-03-01",
    " ",
    "",
    None,
]


def copy_with_edge_case_rows(source_dir: Path, target_dir: Path) -> None:
    rows_by_table = {
        "loan_ledger": _make_ledger_rows(),
        "annuity_ledger": [
            row | {"entry_id": -index}
            for index, row in enumerate(_make_ledger_rows(), 1)
        ],
        "clickstream": _make_clickstream_rows(),
        "customer_attributes": _make_attribute_rows(),
        "customer_financials": _make_financial_rows(),
        "ledger_feed": _make_feed_rows(),
        "model_scores": _make_score_rows(),
        "model_bank": _make_model_rows(),
    }
    for name, rows in rows_by_table.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            target_dir / f"{name}.parquet",
        )


def _cycle_value(values, index: int):
    return values[index % len(values)]


def _make_application_key(index: int) -> dict:
    snapshot_dates = (
        START_DATE,
        START_DATE,
        date(2024, 3, 31),
        date(2024, 4, 1),
        date(2024, 9, 1),
        date(2022, 12, 1),
    )
    return {
        "customer_id": _cycle_value(CUSTOMER_IDS, index),
        "snapshot_date": _cycle_value(snapshot_dates, index),
    }


def _make_ledger_rows() -> list[dict]:
    rows = [
        {
            "loan_id": f"{customer_id}_2023_09_01" if index % 5 else customer_id,
            "customer_id": customer_id,
            "loan_start_date": _cycle_value(
                (START_DATE, START_DATE, None, date(2023, 9, 2)), index + month // 4
            ),
            "tenure": _cycle_value((12, None), month),
            "installment_num": month or None,
            "loan_amt": _cycle_value((1200.0, None, -0.0), month),
            "due_amt": _cycle_value((100.0, 0.0, None, 33.33, -100.0), index + month),
            "paid_amt": None,
            "overdue_amt": _cycle_value(
                (100.0, 99.99, 0.0, -50.0, None, 1e15, 0.01), index * month
            ),
            "balance": _cycle_value((600.0, None), index),
            "snapshot_date": add_months(START_DATE, month),
        }
        for index, customer_id in enumerate(CUSTOMER_IDS)
        for month in (0, 1, 2, 5, 6, 7, 9)
    ]
    restated_rows = [row | {"overdue_amt": 400.0} for row in rows[::3]]
    return (
        rows
        + rows[::2]
        + restated_rows
        + [rows[0] | {"snapshot_date": date(2024, 3, 2)}]
    )


def _make_clickstream_rows() -> list[dict]:
    rows = [
        {
            "customer_id": customer_id,
            "snapshot_date": snapshot_date,
            "fe_1": value,
            "fe_2": None if value else 0,
        }
        for customer_id in (*CUSTOMER_IDS, None)
        for snapshot_date in (date(2023, 7, 1), date(2023, 7, 2), START_DATE)
        for value in (None, 0, 2**31 - 1, 2**31 - 2, -5)
    ]
    return rows + rows[::2]


def _make_attribute_rows() -> list[dict]:
    names = (
        "",
        ' a, "b" ',
        "line\nbreak",
        "carriage\r\nreturn",
        "back\\slash\\",
        '"',
        "#1",
        "\\N",
        "null",
        None,
    )
    ssns = ("000-00-0000", "000-00-0000\n", " 000-00-0000", "٠٠٠-00-0000", None)
    return [
        _make_application_key(index)
        | {
            "full_name": _cycle_value(names, index),
            "age": _cycle_value(AGES, index),
            "ssn": _cycle_value(ssns, index),
            "occupation": _cycle_value(CATEGORIES, index),
        }
        for index in range(30)
    ]


def _make_financial_rows() -> list[dict]:
    string_columns = (
        "annual_income",
        "changed_credit_limit",
        "outstanding_debt",
        "amount_invested_monthly",
        "monthly_balance",
    )
    string_columns += ("num_of_loan", "num_of_delayed_payment")
    return [
        _make_application_key(index)
        | {
            name: _cycle_value(NUMERIC_STRINGS, index + offset)
            for offset, name in enumerate(string_columns)
        }
        | {
            "monthly_inhand_salary": _cycle_value(
                (0.0, -0.5, -1.0, 900.0, None), index
            ),
            "total_emi_per_month": _cycle_value((0.0, -1.0, 10.0), index),
            "interest_rate": _cycle_value((100.0, 100.01, -0.0, -1.0), index),
            "num_credit_card": _cycle_value((-1, 0, 2**31 - 1), index),
            "type_of_loan": _cycle_value(LOAN_LISTS, index),
            "credit_history_age": _cycle_value(CREDIT_HISTORY_AGES, index),
            "payment_behaviour": _cycle_value(PAYMENT_BEHAVIOURS, index),
            "credit_mix": _cycle_value(CATEGORIES, index),
            "payment_of_min_amount": _cycle_value(CATEGORIES, index + 3),
        }
        for index in range(10, 45)
    ]


def _make_feed_rows() -> list[dict]:
    received_at = datetime(2025, 1, 1, tzinfo=UTC)
    return [
        {
            "line_id": -index,
            "file_name": "odd.csv",
            "received_at": received_at,
            "line_text": text,
        }
        for index, text in enumerate(FEED_LINES + FEED_LINES, 1)
    ]


def _make_score_rows() -> list[dict]:
    scores_by_model = {
        "edges": (0.0, 0.5, 0.7, 1.0, None),
        "It's/odd=1": (0.25,),
        "silent": (None,),
        "": (1e-30, 2e-30),
    }
    return [
        _make_application_key(index)
        | {"model_name": name, "model_predictions": _cycle_value(scores, index)}
        for name, scores in scores_by_model.items()
        for index in range(50)
    ]


def _make_model_rows() -> list[dict]:
    """Build an ensemble (a deep tree with shared nodes plus a single-leaf tree) and a linear model with an empty name."""
    inputs = [
        {"input_no": 7, "feature": "fe_1_mean", "center": 100.0, "spread": 10.0},
        {
            "input_no": 3,
            "feature": "occupation",
            "category": "It's \\ `${odd}`",
            "center": 0.0,
            "spread": 1.0,
        },
    ]
    base_split = {"input_no": 7, "yes_node": 20, "missing_node": 6}
    deep_tree = [
        base_split
        | {"node_no": node_no, "threshold": node_no - 3.0, "no_node": node_no + 1}
        for node_no in range(6)
    ]
    deep_tree += [
        {
            "node_no": 6,
            "input_no": 3,
            "threshold": 0.5,
            "yes_node": 21,
            "no_node": 20,
            "missing_node": 20,
        }
    ]
    deep_tree += [{"node_no": 20, "leaf": -1.0}, {"node_no": 21, "leaf": 1.0}]
    nodes = [{"tree_no": 9, "node_no": 0, "leaf": 0.25}] + [
        node | {"tree_no": 4} for node in reversed(deep_tree)
    ]
    model = {
        "model_name": "It's/odd=1",
        "model_kind": "trees",
        "train_date": START_DATE,
        "intercept": -0.5,
    }
    unnamed_model = {
        "model_name": "",
        "model_kind": "linear",
        "inputs": [item | {"weight": 0.5} for item in inputs],
    }
    return [
        model | {"inputs": inputs, "nodes": nodes},
        model | unnamed_model | {"nodes": []},
    ]
