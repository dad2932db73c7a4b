"""Declared schemas for the input tables, job state tables and dashboard tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

STRING = StringType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DATE = DateType()
LOCAL_TIME = TimestampNTZType()

# Stay below the maximum precision, where Spark would lose one digit of scale on every addition.
MONEY = DecimalType(36, 10)


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a table or has a different type."""


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SILVER = _schema(
    txn_id=STRING,
    source_name=STRING,
    source_type=STRING,
    merchant_raw=STRING,
    description_raw=STRING,
    transaction_kind=STRING,
    direction=STRING,
    owner_scope=STRING,
    category_lv1=STRING,
    category_lv2=STRING,
    data_completeness_status=STRING,
    statement_month=STRING,
    funding_account=STRING,
    payment_due_date=STRING,
    needs_review_flag=BOOLEAN,
    review_reason=STRING,
    is_spend_target=BOOLEAN,
    matched_group_id=STRING,
    run_id=STRING,
    txn_date=STRING,
    amount=DOUBLE,
)

DECISIONS = _schema(
    decision_id=BIGINT,
    txn_id=STRING,
    decided_at=LOCAL_TIME,
    decided_kind=STRING,
    decided_category=STRING,
)

INPUT_SCHEMAS = {
    "silver_transactions": SILVER,
    "source_accounts": _schema(
        source_name=STRING,
        household_id=BIGINT,
        source_type=STRING,
        owner_scope=STRING,
        funding_account=STRING,
        opened_on=DATE,
        closed_on=DATE,
    ),
    "ingest_runs": _schema(
        run_id=STRING, started_at=LOCAL_TIME, finished_at=LOCAL_TIME, status=STRING
    ),
    "statement_files": _schema(
        file_id=BIGINT,
        source_name=STRING,
        layout=STRING,
        file_name=STRING,
        uploaded_at=LOCAL_TIME,
    ),
    "statement_lines": _schema(file_id=BIGINT, line_no=INT, line_text=STRING),
    "review_decisions": DECISIONS,
    "proposed_rules": _schema(
        rule_id=BIGINT,
        priority=INT,
        keyword=STRING,
        match_field=STRING,
        category_lv1=STRING,
        enabled=BOOLEAN,
    ),
}

PARSED_LINES = _schema(
    file_id=BIGINT,
    line_no=INT,
    source_name=STRING,
    layout=STRING,
    txn_date=DATE,
    amount=DOUBLE,
    balance=DOUBLE,
    merchant_raw=STRING,
    description_raw=STRING,
    reason=STRING,
    line_text=STRING,
    outcome=STRING,
)

MEMBERSHIPS = _schema(source_name=STRING, household_id=BIGINT)

RUNNING_CASHFLOW = _schema(
    household_id=BIGINT,
    year_month=STRING,
    income_amount=MONEY,
    real_spend_amount=MONEY,
    txn_count=BIGINT,
)

RECEIPTS = _schema(
    file_id=BIGINT,
    skipped_count=BIGINT,
    accepted_count=BIGINT,
    rejected_count=BIGINT,
    net_amount=DOUBLE,
    first_date=DATE,
    last_date=DATE,
)

LATEST_DECISIONS = _schema(
    canonical_dedup_key=STRING,
    decision_id=BIGINT,
    decided_at=LOCAL_TIME,
    decided_kind=STRING,
    decided_category=STRING,
)

REVIEW_QUEUE = _schema(
    canonical_dedup_key=STRING,
    source_name=STRING,
    txn_date=DATE,
    amount_abs=DOUBLE,
    review_reason=STRING,
    decision_id=BIGINT,
)

DASHBOARD_TABLES = {
    "monthly_cashflow": _schema(
        year_month=STRING,
        income_amount=DOUBLE,
        real_spend_amount=DOUBLE,
        net_cashflow=DOUBLE,
    ),
    "monthly_spend_by_category": _schema(
        year_month=STRING, category_lv1=STRING, category_lv2=STRING, spend_amount=DOUBLE
    ),
    "monthly_spend_by_owner": _schema(
        year_month=STRING, owner_scope=STRING, spend_amount=DOUBLE
    ),
    "monthly_savings_estimate": _schema(
        year_month=STRING,
        income_amount=DOUBLE,
        real_spend_amount=DOUBLE,
        estimated_savings=DOUBLE,
    ),
    "data_completeness": _schema(
        year_month=STRING, data_completeness_status=STRING, row_count=BIGINT
    ),
    "review_queue_count": _schema(
        year_month=STRING, review_reason=STRING, review_count=BIGINT
    ),
}


def validate_schema(
    table: str, actual_schema: StructType, expected_schema: StructType
) -> None:
    """Raise ``SchemaMismatchError`` listing every expected column that is missing or mistyped.

    Extra columns, a different column order and timestamps stored with a time zone are allowed.
    """
    actual_types = {field.name: field.dataType for field in actual_schema}
    errors = []
    for field in expected_schema:
        actual = actual_types.get(field.name)
        expected = field.dataType
        if actual is None:
            errors.append(f"{field.name} is missing")
        elif actual != expected and (actual, expected) != (TimestampType(), LOCAL_TIME):
            errors.append(
                f"{field.name} is {actual.simpleString()}, expected {expected.simpleString()}"
            )
    if errors:
        raise SchemaMismatchError(
            f"{table} does not have its declared schema: {'; '.join(errors)}"
        )
