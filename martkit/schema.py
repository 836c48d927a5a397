"""Column lists, types and dimension specifications of the car-sales mart."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The 12 business columns of a sale, in delivered order.
SALES_COLUMNS = (
    "Branch_ID",
    "Dealer_ID",
    "Model_ID",
    "Revenue",
    "Units_Sold",
    "Date_ID",
    "Day",
    "Month",
    "Year",
    "BranchName",
    "DealerName",
    "Product_Name",
)

SALES_SCHEMA = T.StructType(
    [
        T.StructField("Branch_ID", T.StringType()),
        T.StructField("Dealer_ID", T.StringType()),
        T.StructField("Model_ID", T.StringType()),
        T.StructField("Revenue", T.LongType()),
        T.StructField("Units_Sold", T.LongType()),
        T.StructField("Date_ID", T.StringType()),
        T.StructField("Day", T.IntegerType()),
        T.StructField("Month", T.IntegerType()),
        T.StructField("Year", T.IntegerType()),
        T.StructField("BranchName", T.StringType()),
        T.StructField("DealerName", T.StringType()),
        T.StructField("Product_Name", T.StringType()),
    ]
)

# Columns whose delivered text is converted to a number on load, with the
# bit width of the target integer type.
NUMERIC_COLUMNS = {"Revenue": 64, "Units_Sold": 64, "Day": 32, "Month": 32, "Year": 32}

SILVER_SCHEMA = T.StructType(
    SALES_SCHEMA.fields
    + [
        T.StructField("model_category", T.StringType()),
        T.StructField("RevenuePerUnit", T.DoubleType()),
    ]
)

# The watermark starts below every Date_ID token.
INITIAL_WATERMARK = "DT00000"
WATERMARK_COLUMN = "Date_ID"


@dataclass(frozen=True)
class DimensionSpec:
    """A Type 1 dimension: a business key, its attributes and a surrogate key.

    ``recency`` orders the rows of one member; the attributes of its most
    recent row win, ties going to the greatest attribute values.
    """

    name: str
    business_key: str
    attributes: tuple[str, ...]
    surrogate_key: str
    recency: str | None = "Date_ID"

    @property
    def columns(self) -> list[str]:
        return [self.business_key, *self.attributes, self.surrogate_key]

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(self.business_key, T.StringType())]
            + [T.StructField(a, T.StringType()) for a in self.attributes]
            + [T.StructField(self.surrogate_key, T.LongType())]
        )


DIM_BRANCH = DimensionSpec("dim_branch", "Branch_ID", ("BranchName",), "dim_branch_key")
DIM_DEALER = DimensionSpec("dim_dealer", "Dealer_ID", ("DealerName",), "dim_dealer_key")
DIM_MODEL = DimensionSpec("dim_model", "Model_ID", ("model_category",), "dim_model_key")
DIM_DATE = DimensionSpec("dim_date", "Date_ID", (), "dim_date_key")

DIMENSIONS = (DIM_BRANCH, DIM_DEALER, DIM_MODEL, DIM_DATE)

# Short names used in reports about the stored dimensions.
DIMENSION_LABELS = {"dim_branch": "branch", "dim_dealer": "dealer", "dim_model": "model", "dim_date": "date"}

# The business keys that the fact's surrogate keys stand for.
BUSINESS_GRAIN = ("Branch_ID", "Dealer_ID", "Model_ID", "Date_ID")

FACT_MEASURES = ("Revenue", "Units_Sold", "RevenuePerUnit")
# The fact grain, in stored column order.
FACT_KEYS = ("dim_dealer_key", "dim_branch_key", "dim_model_key", "dim_date_key")
FACT_COLUMNS = FACT_MEASURES + FACT_KEYS

FACT_SCHEMA = T.StructType(
    [
        T.StructField("Revenue", T.LongType()),
        T.StructField("Units_Sold", T.LongType()),
        T.StructField("RevenuePerUnit", T.DoubleType()),
    ]
    + [T.StructField(k, T.LongType()) for k in FACT_KEYS]
)


def dimension_for_key(surrogate_key: str) -> DimensionSpec:
    for spec in DIMENSIONS:
        if spec.surrogate_key == surrogate_key:
            return spec
    raise KeyError(surrogate_key)
