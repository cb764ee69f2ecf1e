"""Provider payouts from royalty statements, and alternative monthly revenue allocations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    element_at,
    floor,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tillroll.functions.numbers import sum_amounts, safe_divide, total
from tillroll.functions.times import is_valid_duration, parse_month
from tillroll.jobs import job
from tillroll.operators.joins import join_aggregate, lookup
from tillroll.plans.revenue.royalties import current_sales, read_terms, statements
from tillroll.schemas import ROYALTY
from tillroll.sources.dimensions import read_catalog, read_feed
from tillroll.workspace import materialize

MINIMUM_PAYOUT = 25

# Lower precision than ROYALTY, because Spark would round the sum of two 38-digit decimals.
_BALANCE_TYPE = "decimal(34,8)"


def compute_payouts(royalties: DataFrame, minimum: int = MINIMUM_PAYOUT) -> DataFrame:
    """Compute each provider's payout for each monthly statement.

    A balance of at least ``minimum`` is paid in whole cents. The remainder, or any negative balance
    from refunds, is carried forward to the next statement. Statements with a null provider or an
    invalid month are ``held`` for manual review, so the paid and held amounts plus the final
    carried balances reconcile with the total of all statements.
    """

    def append_closing_balance(balances: Column, statement: Column) -> Column:
        balance = element_at(balances, -1) + statement["royalty"]
        remainder = when(balance >= minimum, balance - floor(balance, 2)).otherwise(
            balance
        )
        return array_append(balances, remainder.cast(_BALANCE_TYPE))

    royalties = materialize(
        royalties.select("report_month", "provider_id", "royalty"), "statements"
    )
    is_payable = (
        col("provider_id").isNotNull() & parse_month("report_month").isNotNull()
    )
    monthly_royalty = struct(
        "report_month", col("royalty").cast(_BALANCE_TYPE).alias("royalty")
    )
    # The collected list is bounded: at most one entry per calendar month for each provider.
    accounts = (
        royalties.where(is_payable)
        .groupBy("provider_id")
        .agg(sort_array(collect_list(monthly_royalty)).alias("months"))
        .withColumn(
            "carried",
            aggregate(
                "months", array(lit(0).cast(_BALANCE_TYPE)), append_closing_balance
            ),
        )
        .select("provider_id", "carried", posexplode("months").alias("at", "month"))
    )
    opening_balance = get("carried", "at")
    closing_balance = get("carried", col("at") + 1)
    amount_cols = {
        "brought_forward": opening_balance,
        "royalty": col("month.royalty"),
        "paid": opening_balance + col("month.royalty") - closing_balance,
        "carried_forward": closing_balance,
    }
    settled = accounts.withColumns(amount_cols).select(
        "month.report_month", "provider_id", *amount_cols
    )
    held = royalties.where(~is_payable).withColumn("held", col("royalty"))
    decimal_cols = {
        name: zeroifnull(name).cast(ROYALTY) for name in (*amount_cols, "held")
    }
    return settled.unionByName(held, allowMissingColumns=True).withColumns(decimal_cols)


def revenue_splits(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each provider's monthly sales revenue and two allocations by usage time.

    ``pooled_revenue`` allocates the month's revenue pro rata across all usage time, while
    ``per_user_revenue`` allocates each user's spending across that user's usage time. A sale with
    an invalid duration (or a null user, for the per-user allocation) stays with its original
    provider, so each of the three revenue columns sums to the month's total revenue.
    """
    sales = current_sales(feed, "user_id", "duration").where(col("price").isNotNull())
    has_valid_duration = is_valid_duration("duration")
    spending = materialize(
        lookup(
            sales,
            catalog.select("resource_id", "provider_id"),
            ["resource_id"],
            like=feed,
        )
        .groupBy("report_month", "user_id", "provider_id")
        .agg(
            total(when(has_valid_duration, col("duration"))).alias("seconds"),
            total(when(has_valid_duration, col("price"))).alias("divisible"),
            F.sum("price").alias("revenue"),
        ),
        "spending",
    )
    revenue_per_second = safe_divide(F.sum("divisible"), F.sum("seconds")).alias(
        "per_second"
    )

    def allocate_revenue(revenue_col: str) -> Column:
        unallocated = (col(revenue_col) - col("divisible")).cast("double")
        return unallocated + col("seconds") * zeroifnull("per_second")

    user_keys = ["report_month", "user_id"]
    per_user_revenue = when(col("user_id").isNull(), col("revenue")).otherwise(
        allocate_revenue("revenue")
    )
    provider_totals = (
        lookup(
            spending, spending.groupBy(*user_keys).agg(revenue_per_second), user_keys
        )
        .groupBy("report_month", "provider_id")
        .agg(
            F.sum("seconds").alias("seconds"),
            sum_amounts("revenue").alias("sold_revenue"),
            F.sum(per_user_revenue).alias("per_user_revenue"),
            F.sum("divisible").alias("divisible"),
        )
    )
    monthly_rates = spending.groupBy("report_month").agg(revenue_per_second)
    pooled = join_aggregate(
        provider_totals, monthly_rates, ["report_month"], like=spending
    )
    pooled = pooled.withColumn("pooled_revenue", allocate_revenue("sold_revenue"))
    return pooled.drop("per_second", "divisible")


@job
def provider_payouts(
    spark: SparkSession, tables_dir: str, minimum: int = MINIMUM_PAYOUT
) -> DataFrame:
    """Compute monthly provider payouts, carrying forward small and negative balances."""
    return compute_payouts(
        statements(read_feed(spark, tables_dir), read_terms(spark, tables_dir)), minimum
    )


@job
def revenue_by_usage_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each provider's revenue as if it were allocated by usage time instead of sales."""
    return revenue_splits(read_feed(spark, tables_dir), read_catalog(spark, tables_dir))
