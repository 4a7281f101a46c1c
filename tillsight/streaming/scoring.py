"""Streaming churn scoring with a saved model."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DecimalType

from tillsight.functions.months import date_of_day
from tillsight.functions.nulls import all_not_null
from tillsight.functions.numbers import safe_divide, total
from tillsight.models.forest import ChurnModel
from tillsight.operators.churn import churn_eligible, join_account_features
from tillsight.operators.features import to_discount_units, mean_discount
from tillsight.operators.spread import aggregate_by_key
from tillsight.schemas import DATE, DOUBLE, INT, LONG, MONEY_TOTAL, TEXT, build_schema
from tillsight.sources.scratch import stage
from tillsight.sources.store import Table, Transaction, build_key_range_filter
from tillsight.streaming.runner import build_store_writer
from tillsight.streaming.snapshot import advance_snapshot
from tillsight.streaming.totals import RunningTotals

CHURN_SCORES = Table(
    "churn_scores",
    build_schema(
        customer_id=TEXT,
        frequency=LONG,
        monetary=MONEY_TOTAL,
        tenure_days=INT,
        probability=DOUBLE,
    ),
    key=("customer_id",),
)

CUSTOMER_FEATURES = Table(
    "customer_features",
    build_schema(
        customer_id=TEXT,
        frequency=LONG,
        monetary=MONEY_TOTAL,
        avg_order_value=DOUBLE,
        distinct_categories=LONG,
        avg_discount_used=DOUBLE,
        last_order=DATE,
        discount_units=DecimalType(38, 0),
        discount_orders=LONG,
    ),
    key=("customer_id",),
)

# Per-order aggregates that can be updated incrementally as more lines arrive.
_BASKETS = Table(
    "baskets",
    build_schema(
        order_id=TEXT,
        customer_id=TEXT,
        order_date=DATE,
        order_value=MONEY_TOTAL,
        n_categories=LONG,
        discount_total=DecimalType(28, 4),
        discount_lines=LONG,
    ),
    key=("order_id",),
)
_ORDER_CATEGORIES = Table(
    "order_categories", build_schema(order_id=TEXT, category=TEXT)
)


def _merge_baskets(store: Transaction, partial_baskets: DataFrame) -> DataFrame:
    to_insert = partial_baskets.filter("fresh")
    to_merge = partial_baskets.filter("NOT fresh")
    order_category_cols = "order_id", F.explode("categories").alias("category")
    new_categories = store.append_unseen(
        _ORDER_CATEGORIES, to_merge.select(*order_category_cols)
    )
    store.append(_ORDER_CATEGORIES, to_insert.select(*order_category_cols))
    category_deltas = new_categories.withColumn("n_categories", F.lit(1))
    basket_deltas = to_merge.unionByName(category_deltas, allowMissingColumns=True)
    sum_rules = dict.fromkeys(
        ("order_value", "n_categories", "discount_total", "discount_lines"), total
    )
    merge_rules = {"customer_id": F.min, "order_date": F.min, **sum_rules}
    new_baskets = to_insert.withColumn("n_categories", F.size("categories"))
    return store.merge(_BASKETS, basket_deltas, merge_rules, fresh=new_baskets)


def _build_partial_baskets(lines: DataFrame, stored_baskets: DataFrame) -> DataFrame:
    """Aggregate lines to one row per order, or per order and category for skewed orders.

    A row is marked ``fresh`` if it is the only row for a new order and so needs no further merging.
    """

    def aggregate_lines(df: DataFrame, per_order: bool) -> DataFrame:
        partial_baskets = df.groupBy(
            "order_id" if per_order else ["order_id", "category"]
        ).agg(
            F.min("customer_id").alias("customer_id"),
            F.min("order_date").alias("order_date"),
            total("revenue").alias("order_value"),
            total("discount_pct").alias("discount_total"),
            F.count("discount_pct").alias("discount_lines"),
            F.array_distinct(F.collect_list("category")).alias("categories"),
        )
        return partial_baskets.drop("category").withColumn(
            "fresh", all_not_null("order_id") & F.lit(per_order)
        )

    partial_baskets = aggregate_by_key(
        lines,
        "order_id",
        partial(aggregate_lines, per_order=True),
        if_heavy=partial(aggregate_lines, per_order=False),
    )
    flagged_baskets = partial_baskets.join(
        stored_baskets.select("order_id", F.lit(True).alias("known")),
        "order_id",
        "left",
    )
    return stage(
        flagged_baskets.withColumn("fresh", F.col("fresh") & F.isnull("known")).drop(
            "known"
        )
    )


def _update_features(
    store: Transaction, lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Upsert ``CUSTOMER_FEATURES`` from a batch of lines.

    Return the affected customers and the updated features of those who still have orders.
    """
    discount_units = to_discount_units(safe_divide("discount_total", "discount_lines"))
    running_totals = RunningTotals(
        CUSTOMER_FEATURES,
        _BASKETS,
        sums={
            "monetary": F.col("order_value"),
            "discount_units": discount_units,
            "discount_orders": discount_units.isNotNull().cast("long"),
        },
        maxima={
            "last_order": F.col("order_date"),
            "distinct_categories": F.col("n_categories"),
        },
    )
    stored_baskets = stage(store.lookup(_BASKETS, lines))
    totals = running_totals.after(
        store,
        stored_baskets,
        _merge_baskets(store, _build_partial_baskets(lines, stored_baskets)),
    )
    features = totals.filter(F.col("frequency") > 0).withColumns(
        {
            "avg_order_value": safe_divide("monetary", "frequency"),
            "avg_discount_used": mean_discount(
                F.col("discount_units"), F.col("discount_orders")
            ),
        }
    )
    return totals, store.upsert(CUSTOMER_FEATURES, features, stale=totals)


def keep_churn_scores(
    lines: DataFrame, accounts: DataFrame, model_dir: str, store_dir: str
) -> DataStreamWriter:
    """Build a stream writer that maintains ``CUSTOMER_FEATURES`` and ``CHURN_SCORES``.

    Each batch rescores the eligible customers it affects. Advancing the snapshot date changes the
    tenure of every account, so all eligible customers are then rescored from their stored features.
    """
    model = ChurnModel.load(lines.sparkSession, model_dir)

    def apply_batch(store: Transaction, batch: DataFrame) -> None:
        staged_batch = stage(batch)
        affected_customers, updated_features = _update_features(store, staged_batch)
        previous_day, current_day = advance_snapshot(store, staged_batch)

        def score_customers(
            features: DataFrame, customer_accounts: DataFrame
        ) -> DataFrame:
            as_of = date_of_day(current_day)
            return model.score(
                churn_eligible(
                    join_account_features(features, customer_accounts, as_of)
                )
            )

        if current_day == previous_day:
            accounts_in_range = accounts.filter(
                build_key_range_filter(affected_customers, ["customer_id"])
            )
            store.upsert(
                CHURN_SCORES,
                score_customers(updated_features, accounts_in_range),
                stale=affected_customers,
            )
        else:
            store.replace(
                CHURN_SCORES, score_customers(store.read(CUSTOMER_FEATURES), accounts)
            )

    required_cols = [
        "order_id",
        "customer_id",
        "order_date",
        "category",
        "discount_pct",
        "revenue",
    ]
    return build_store_writer(lines.select(required_cols), store_dir, apply_batch)
