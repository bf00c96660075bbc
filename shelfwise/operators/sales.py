"""Sales marts: monthly sales, order totals, product rankings and star slices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import latest_per_key, net_line_amount, year_month
from ..functions.joins import left_join_on_key
from ..functions.ranking import global_positions
from ..functions.sequences import with_last_known
from ..functions.states import carried_totals
from .inventory import latest_reading_order
from .maintenance import latest_by_key


def _sales_measures(amount: str = "total_order_amount", order: str = "order_id"):
    return [F.sum(amount).alias("total_sales"),
            F.countDistinct(order).alias("total_transactions")]


def _average(total: str, count: str) -> F.Column:
    return F.round(F.try_divide(F.col(total), F.col(count)), 4).cast("decimal(38,4)")


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Per (year, month) of ``order_date``: summed amounts, distinct orders, average.

    Every row counts, whatever its status (callers filter beforehand if they
    want). A month with no order id or no amount gets a NULL average instead
    of a division error. The distinct count is planned as a two-level
    aggregation, so a busy month is combined map-side before it is shuffled.
    """
    return (sales.groupBy(*year_month("order_date"))
            .agg(*_sales_measures())
            .withColumn("avg_sales_per_transaction",
                        _average("total_sales", "total_transactions")))


def monthly_sales_by_status(sales: DataFrame) -> DataFrame:
    """Monthly sales per order status, with case and surrounding blanks folded."""
    status = F.lower(F.regexp_replace("order_status", r"(?U)^\s+|\s+$", ""))
    return (sales.groupBy(*year_month("order_date"), status.alias("status"))
            .agg(*_sales_measures()))


def order_totals(items: DataFrame) -> DataFrame:
    """Net amount of each order from its lines, rounded half up to cents.

    Lines with a NULL quantity, price or discount add nothing; an order whose
    lines are all like that gets NULL.
    """
    return (items.groupBy("order_id")
            .agg(F.round(F.sum(net_line_amount()), 2).cast("decimal(12,2)")
                 .alias("order_total")))


def _rank_within_category(df: DataFrame, top_n: int | None) -> DataFrame:
    """Add ``product_rank``, without moving a large category to one task.

    For the first ``top_n`` ranks Spark limits each category before the shuffle.
    All ranks come from positions in one order of the table, by category first.
    """
    if top_n is not None:
        w = Window.partitionBy("category").orderBy(
            F.col("total_quantity_sold").desc_nulls_first(), F.col("product_id").asc())
        return df.withColumn("product_rank", F.row_number().over(w)).filter(F.col("product_rank") <= top_n)
    placed = global_positions(df, [("category", True), ("total_quantity_sold", False),
                                   ("product_id", True)], "_place")
    first = placed.groupBy(F.col("category").alias("_category")).agg(F.min("_place").alias("_first"))
    return (placed.join(first, F.col("category").eqNullSafe(F.col("_category")))
            .withColumn("product_rank", F.col("_place") - F.col("_first") + 1))


def sold_products(products: DataFrame, items: DataFrame, amount: str = "unit_price") -> DataFrame:
    """Units and amount sold per product and category.

    Every product row pairs with every order line of the same product id, so a
    product listed twice counts its lines twice. ``total_amount`` sums unit
    prices (quantity and discount ignored) unless ``amount="net"``, which sums
    quantity x unit price - discount.

    The lines are aggregated per product before the join: the join then sees
    one row per sold product instead of every line, and a product that holds a
    large share of the lines is combined map-side.
    """
    if amount == "unit_price":
        amount_expr, amount_type = F.col("unit_price"), "decimal(20,2)"
    elif amount == "net":
        amount_expr, amount_type = net_line_amount(), "decimal(38,2)"
    else:
        raise ValueError(f"amount must be 'unit_price' or 'net', not {amount!r}")
    per_product = (items.filter(F.col("product_id").isNotNull())
                   .groupBy("product_id")
                   .agg(F.sum("quantity").alias("_units"),
                        F.sum(amount_expr).alias("_amount")))
    pairs = products.select("product_id", "category").join(per_product, "product_id")
    return (pairs.groupBy("product_id", "category")
            .agg(F.sum("_units").cast("bigint").alias("total_quantity_sold"),
                 F.sum("_amount").cast(amount_type).alias("total_amount")))


def top_products_per_cat(products: DataFrame, items: DataFrame,
                         amount: str = "unit_price", top_n: int | None = None) -> DataFrame:
    """:func:`sold_products` ranked by units within their category.

    Ties rank the lower product id first.
    """
    ranked = _rank_within_category(sold_products(products, items, amount), top_n)
    return ranked.select("product_id", "category", "total_quantity_sold",
                         "total_amount", F.col("product_rank").cast("int"))


def current_rows(df: DataFrame, key: str, tie_break: tuple[str, ...] = ()) -> DataFrame:
    """Per non-NULL ``key``, the row with the greatest ingestion_date (NULL lowest).

    Rows tied on the load time are told apart by ``tie_break`` and then by all
    other columns (greatest first, NULL lowest), so a recomputed task picks
    the same row.
    """
    rest = [c for c in df.columns if c not in (key, "ingestion_date", *tie_break)]
    order = [F.col(c).desc_nulls_last() for c in ("ingestion_date", *tie_break, *rest)]
    return latest_per_key(df.filter(F.col(key).isNotNull()), [key], order)


CUSTOMER_TIE_BREAK = ("customer_name", "email", "region", "source_system", "signup_date")


def star_slice(fact: DataFrame, dimensions: list[tuple[DataFrame, str]],
               by: list, measures: list) -> DataFrame:
    """Aggregate a fact by attributes of the dimensions it references.

    Each dimension is left-joined on its key (rows without a match keep NULL
    attributes, and NULL keys are spread instead of meeting in one task);
    dimensions should hold one row per key, e.g. from :func:`current_rows`.
    Joins hash all columns of the fact, so it should hold only those in use.
    """
    joined = fact
    for dim, key in dimensions:
        joined = left_join_on_key(joined, dim, key)
    return joined.groupBy(*by).agg(*measures)


def sales_by_store_city_month(sales: DataFrame, stores_raw: DataFrame) -> DataFrame:
    """Star slice: sales per store city and month, city from the current store row."""
    stores = current_rows(stores_raw, "store_id").select("store_id", "city")
    fact = sales.select("store_id", "order_date", "order_id", "total_order_amount")
    return star_slice(fact, [(stores, "store_id")], ["city", *year_month("order_date")],
                      _sales_measures())


def sales_by_region_month(sales: DataFrame, customers_raw: DataFrame) -> DataFrame:
    """Star slice: sales per customer region and month, region as it is now."""
    customers = (current_rows(customers_raw, "customer_id", CUSTOMER_TIE_BREAK)
                 .select("customer_id", "region"))
    fact = sales.select("customer_id", "order_date", "order_id", "total_order_amount")
    return star_slice(fact, [(customers, "customer_id")],
                      ["region", *year_month("order_date")], _sales_measures())


def sales_by_category_month(items: DataFrame, orders_raw: DataFrame,
                            products_raw: DataFrame) -> DataFrame:
    """Star slice: units, net line revenue and line count per category and month.

    Each line takes the month of its current order row and the category of its
    current product row; a missing order or product gives NULL.
    """
    orders = (current_rows(orders_raw, "order_id")
              .select("order_id", F.col("order_timestamp").cast("date").alias("_d")))
    products = current_rows(products_raw, "product_id").select("product_id", "category")
    lines = items.select("order_id", "product_id", "quantity",
                         net_line_amount().alias("_net"))
    return star_slice(lines, [(orders, "order_id"), (products, "product_id")],
                      ["category", *year_month("_d")],
                      [F.sum("quantity").cast("bigint").alias("units"),
                       F.sum("_net").cast("decimal(38,2)").alias("net_amount"),
                       F.count(F.lit(1)).alias("lines")])


def store_staffing(employees_raw: DataFrame, stores_raw: DataFrame) -> DataFrame:
    """Headcount and payroll per store of the current employee rows."""
    staff = (current_rows(employees_raw, "employee_id")
             .groupBy("store_id")
             .agg(F.count(F.lit(1)).alias("headcount"),
                  F.sum("salary").cast("decimal(22,2)").alias("payroll")))
    stores = current_rows(stores_raw, "store_id").select("store_id", "store_name", "city")
    return (left_join_on_key(staff, stores, "store_id")
            .select("store_id", "store_name", "city", "headcount", "payroll"))


def cost_history(products_raw: DataFrame) -> DataFrame:
    """(product_id, since, known): what each product cost from when on.

    ``known`` is a struct, so that an unknown cost still replaces an earlier one. The
    earliest cost also counts for all time before it, which ``since`` NULL stands for.
    Of several costs loaded at one instant the greatest counts.
    """
    costs = (products_raw.where("product_id IS NOT NULL")
             .groupBy("product_id", F.col("ingestion_date").alias("since"))
             .agg(F.struct(F.max("cost").alias("cost")).alias("known")))
    first = F.min_by("known", F.struct(F.col("since").isNotNull(), "since"))
    always = costs.groupBy("product_id").agg(first.alias("known"))
    return costs.where("since IS NOT NULL").unionByName(
        always.withColumn("since", F.lit(None).cast("timestamp_ntz")))


def product_margin_month(items: DataFrame, orders: DataFrame, products_raw: DataFrame,
                         num_ranges: int | None = None) -> DataFrame:
    """Revenue, cost and margin per product and month of the order.

    ``orders`` holds one row per order id. Each line is costed at what its product cost
    when the order was placed: lines and cost changes are sorted together by product and
    time, and the last known cost is carried along, so a product with many lines or many
    changes is neither joined pairwise nor kept in one task. Lines whose amount or cost is
    unknown add only to ``lines_left_out``.
    """
    lines = left_join_on_key(
        items.select("order_item_id", "order_id", "product_id", "quantity",
                     net_line_amount().alias("net")),
        orders.select("order_id", F.col("order_timestamp").alias("since")), "order_id")
    events = lines.withColumn("is_line", F.lit(True)).unionByName(
        cost_history(products_raw).withColumn("is_line", F.lit(False)), allowMissingColumns=True)
    costed = with_last_known(events, "product_id", ["since", "is_line", "order_item_id"], "known",
                             "current", num_ranges).where("is_line")
    cost = F.col("quantity").cast("decimal(10,0)") * F.col("current.cost")
    counted = F.col("net").isNotNull() & cost.isNotNull()
    sums = costed.groupBy("product_id", *year_month("since")).agg(
        F.sum(F.when(counted, F.col("net"))).cast("decimal(38,2)").alias("revenue"),
        F.sum(F.when(counted, cost)).cast("decimal(38,2)").alias("cost"),
        F.count_if(~counted).alias("lines_left_out"))
    return sums.select("product_id", "year", "month", "revenue", "cost",
                       (F.col("revenue") - F.col("cost")).cast("decimal(38,2)").alias("margin"),
                       "lines_left_out")


def monthly_sales_revisions(sales: DataFrame) -> DataFrame:
    """Each month's sales as they were known at the end of every month of loading.

    ``sales`` keeps its load time. An order counts in the month of its date, with the row
    loaded last by then, so late and corrected orders change earlier months' figures.
    ``change`` is the difference to what was known a month of loading before. Orders without
    a date form a NULL month. Rows without an order id or a load time are left out.
    """
    loaded = (sales.where("order_id IS NOT NULL AND ingestion_date IS NOT NULL")
              .withColumn("known_month", F.trunc(F.col("ingestion_date").cast("date"), "month"))
              .withColumn("state", F.struct("order_id", "known_month")))
    states = latest_by_key(loaded, "state").select(
        "order_id", "known_month", F.trunc("order_date", "month").alias("sales_month"), "total_order_amount")
    known = carried_totals(states, ["order_id"], "known_month", ["sales_month"], "total_order_amount")
    total = F.col("total").cast("decimal(22,2)")
    in_order = Window.partitionBy("sales_month").orderBy("number")
    follows = F.lag("number").over(in_order) == F.col("number") - 1
    return known.select("sales_month", "known_month", F.col("keys").alias("orders"),
                        total.alias("total_sales"),
                        F.when(follows, total - F.lag(total).over(in_order)).cast("decimal(23,2)")
                        .alias("change"))


def _folded(column: str) -> F.Column:
    return F.lower(F.regexp_replace(column, r"(?U)^\s+|\s+$", ""))


def sales_and_stock_by_category_city(items: DataFrame, orders: DataFrame, readings: DataFrame,
                                     products: DataFrame, stores: DataFrame) -> DataFrame:
    """Monthly sales beside closing stock, per product category and store city.

    Both facts are summed by the same attributes before they meet, so neither multiplies
    the other. Where an id has several rows, its greatest non-NULL value counts. Stock is what
    the newest reading of each product and store up to month end says, however old; months
    without any reading have none. A category, city or date that is unknown is NULL.
    Months with stock only have 0 units and a net amount of 0.
    """
    category = products.groupBy("product_id").agg(F.max(_folded("category")).alias("category"))
    city = stores.groupBy("store_id").agg(F.max(_folded("city")).alias("city"))
    placed = orders.groupBy("order_id").agg(F.trunc(F.max("order_date"), "month").alias("month"),
                                            F.max("store_id").alias("store_id"))
    keys = ["category", "city", "month"]
    lines = items.select("order_id", "product_id", "quantity", net_line_amount().alias("net"))
    sold = star_slice(lines, [(placed, "order_id"), (category, "product_id"), (city, "store_id")], keys,
                      [F.sum("quantity").alias("units_sold"), F.sum("net").alias("net_amount")])
    counted = (readings.dropna(subset=["product_id", "store_id", "inventory_date", "stock_level"])
               .withColumn("month", F.trunc("inventory_date", "month")))
    newest = latest_per_key(counted, ["product_id", "store_id", "month"], latest_reading_order())
    levels = left_join_on_key(left_join_on_key(
        newest.select("product_id", "store_id", "month", "stock_level"), category, "product_id"), city, "store_id")
    stock = carried_totals(levels, ["product_id", "store_id"], "month", ["category", "city"], "stock_level")
    both = sold.unionByName(stock.select(*keys, F.col("total").alias("closing_stock")),
                            allowMissingColumns=True)
    return both.groupBy(*keys).agg(
        F.coalesce(F.sum("units_sold"), F.lit(0)).cast("bigint").alias("units_sold"),
        F.coalesce(F.sum("net_amount"), F.lit(0)).cast("decimal(38,2)").alias("net_amount"),
        F.sum("closing_stock").cast("bigint").alias("closing_stock"))
