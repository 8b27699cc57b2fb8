"""Marketplace domain constants and table schemas."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Vertex types, as stored in vertex tables.
USER = "USER"
SELLER = "SELLER"
PRODUCT = "PRODUCT"
VERTEX_TYPES = (USER, SELLER, PRODUCT)

# Action codes as sent by producers, plus the relationship type for a seller's offer.
LIKE = "AIME"
VOUT = "VOUT"
PURCHASE = "ACHAT"
OFFER = "PROPOSE"
ACTION_TYPES = (LIKE, VOUT, PURCHASE)

TEXT = StringType()
TIME = TimestampType()
LONG = LongType()
DOUBLE = DoubleType()


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by ``columns`` as nullable fields."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


EVENTS = build_schema(
    event_time=TIME,
    user_id=TEXT,
    user_city=TEXT,
    product_id=TEXT,
    product_cat=TEXT,
    seller_id=TEXT,
    action_type=TEXT,
    price=DOUBLE,
)
INTERACTIONS = build_schema(build_schema(file_no=LONG, landed_at=TIME), EVENTS)
LANDING_FILES = build_schema(file_name=TEXT, modified_at=TIME, content=TEXT)
ACCOUNT_REVIEWS = build_schema(
    review_id=LONG, reviewed_at=TIME, account_id=TEXT, verdict=TEXT
)

VERTICES = build_schema(id=TEXT, type=TEXT, label=TEXT)
EDGES = build_schema(src=TEXT, dst=TEXT, relationship=TEXT)
DEGREES = build_schema(id=TEXT, out_degree=LONG, in_degree=LONG, degree=LONG)
COMPONENTS = build_schema(VERTICES, component=TEXT)

METRICS = build_schema(
    window_start=TIME,
    window_end=TIME,
    product_cat=TEXT,
    action_type=TEXT,
    action_count=LONG,
    avg_price=DOUBLE,
    total_value=DOUBLE,
    unique_users=LONG,
    active_sellers=LONG,
)
METRIC_UPDATES = build_schema(METRICS, batch_id=LONG)
