"""The sales-line report and its rollups over the order-line star schema.

Plan shape, chosen for a large order_lines table and small catalogue tables:

* the product chain (product -> subcategory -> category) is joined into one small dimension and
  broadcast to the lines (size-checked), so the skewed product_id never drives a shuffle;
* the salesperson chain (salesperson -> employee -> person, salesperson -> territory -> country)
  is likewise one small dimension, broadcast to the order headers;
* lines and headers meet in one shuffle join on sales_order_id;
* the order total is a partial aggregate of the surviving lines (map-side combine), attached to
  the order header in a one-to-one join, and the lines meet that per-order row in one join.
  An order with very many lines is split off and joined through a broadcast of its single order
  row (`operators.joins.join_keyed`), so no task holds a large share of all lines; a window
  over the order would put each order's lines in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlark.functions.codes import (
    decode_order_status, decode_product_class, decode_product_line, decode_product_style,
)
from ledgerlark.functions.text import concat_name
from ledgerlark.operators.joins import HOT_KEY_ROWS, broadcast_if_small, hot_key_rows, join_keyed
from ledgerlark.operators.ranking import top_n_with_ties


class SalesTables:
    """The ten tables of the star schema, by name."""

    def __init__(self, tables: dict[str, DataFrame]):
        self.lines = tables["order_lines"]
        self.headers = tables["order_headers"]
        self.products = tables.get("products")
        self.subcategories = tables.get("product_subcategories")
        self.categories = tables.get("product_categories")
        self.sales_people = tables.get("sales_people")
        self.employees = tables.get("employees")
        self.persons = tables.get("persons")
        self.territories = tables.get("territories")
        self.country_regions = tables.get("country_regions")


# -- dimensions ------------------------------------------------------------------------------

def _product_tables(t: SalesTables) -> list[DataFrame]:
    # The product dimension has at most one row per product: subcategories and categories are
    # joined on their unique keys.
    return [t.products, t.subcategories, t.categories]


def _salesperson_tables(t: SalesTables) -> list[DataFrame]:
    # One row per salesperson: every other table is joined on its unique key.
    return [t.sales_people, t.employees, t.persons, t.territories, t.country_regions]


def product_dimension(t: SalesTables) -> DataFrame:
    """Products that have a known subcategory whose category is known, with labels and names."""
    p = t.products.select("product_id", "name", "standard_cost", "list_price", "days_to_manufacture",
                          "product_line", "class", "style", "product_subcategory_id")
    s = t.subcategories.select("product_subcategory_id", "product_category_id",
                               F.col("name").alias("product_subcategory"))
    c = t.categories.select("product_category_id", F.col("name").alias("product_category"))
    chain = p.join(s, "product_subcategory_id", "inner").join(c, "product_category_id", "inner")
    return chain.select(
        "product_id", "name", "standard_cost", "list_price", "days_to_manufacture",
        decode_product_line("product_line").alias("product_line"),
        decode_product_class("class").alias("product_class"),
        decode_product_style("style").alias("product_style"),
        "product_subcategory", "product_category")


def person_links(t: SalesTables) -> DataFrame:
    """Salespeople with the person found through employees (no employee row: no person)."""
    sp = t.sales_people.select("business_entity_id", "territory_id")
    emp = t.employees.select(F.col("business_entity_id").alias("_employee_id"))
    per = t.persons.select(F.col("business_entity_id").alias("_person_id"), "first_name", "last_name")
    with_emp = sp.join(emp, sp["business_entity_id"] == emp["_employee_id"], "left")
    return with_emp.join(per, with_emp["_employee_id"] == per["_person_id"], "left")


def territory_links(t: SalesTables, salespeople: DataFrame) -> DataFrame:
    terr = t.territories.select(F.col("territory_id").alias("_territory_id"),
                                F.col("name").alias("territory_name"),
                                F.col("group").alias("territory_group"),
                                F.col("country_region_code").alias("_country_code"))
    cr = t.country_regions.select(F.col("country_region_code").alias("_cr_code"),
                                  F.col("name").alias("country_region_name"))
    with_terr = salespeople.join(terr, salespeople["territory_id"] == terr["_territory_id"], "left")
    return with_terr.join(cr, with_terr["_country_code"] == cr["_cr_code"], "left")


def salesperson_dimension(t: SalesTables) -> DataFrame:
    """One row per salesperson: first and last name (through employees) and territory/country."""
    linked = territory_links(t, person_links(t))
    return linked.select("business_entity_id", "first_name", "last_name",
                         "territory_name", "territory_group", "country_region_name")


def salesperson_names(t: SalesTables) -> DataFrame:
    """Display name per salesperson; missing parts count as empty text, so no person gives ' '."""
    return person_links(t).select("business_entity_id",
                                  concat_name("first_name", "last_name").alias("sales_person_name"))


def salesperson_chain_gaps(t: SalesTables) -> DataFrame:
    """Where each salesperson's employee, person, territory and country links break."""
    linked = territory_links(t, person_links(t))
    is_employee = F.col("_employee_id").isNotNull()
    has_person = is_employee & F.col("_person_id").isNotNull()
    has_territory = F.col("_territory_id").isNotNull()
    return linked.select(
        "business_entity_id",
        is_employee.alias("is_employee"),
        has_person.alias("has_person"),
        (has_person & F.col("last_name").isNotNull()).alias("has_last_name"),
        has_territory.alias("has_territory"),
        (has_territory & F.col("_cr_code").isNotNull()).alias("has_country"),
        concat_name("first_name", "last_name").alias("sales_person_name"))


# -- building blocks -------------------------------------------------------------------------

def orders_with_salesperson(t: SalesTables) -> DataFrame:
    """Every order with its status label, salesperson name and the salesperson's territory."""
    dim = broadcast_if_small(salesperson_dimension(t), bounded_by=_salesperson_tables(t))
    h = t.headers.select("sales_order_id", "order_date", "due_date", "ship_date", "status",
                         "sales_person_id")
    joined = h.join(dim, h["sales_person_id"] == dim["business_entity_id"], "left")
    return joined.select(
        "sales_order_id", "order_date", "due_date", "ship_date", "status", "sales_person_id",
        decode_order_status("status").alias("order_status"),
        concat_name("first_name", "last_name").alias("sales_person_name"),
        "territory_name", "territory_group", "country_region_name")


def lines_with_product(t: SalesTables) -> DataFrame:
    """Order lines whose product chain is complete, with the product columns of the report."""
    lines = t.lines.select("sales_order_detail_id", "sales_order_id", "product_id", "order_qty",
                           "unit_price", "unit_price_discount", "line_total")
    return lines.join(broadcast_if_small(product_dimension(t), bounded_by=_product_tables(t)),
                      "product_id", "inner")


def surviving_lines(t: SalesTables) -> DataFrame:
    """The lines the sales-line report keeps (order and product chain present), with the order
    columns; one row per line, repeated deliveries included."""
    return lines_with_product(t).join(orders_with_salesperson(t), "sales_order_id", "inner")


def order_totals(lines: DataFrame, name: str = "sales_order_total") -> DataFrame:
    """Exact decimal sum of line_total and the line count per order (`_n_lines`); a partial
    aggregate, so each task combines its own lines of an order before the shuffle."""
    return lines.groupBy("sales_order_id").agg(F.sum("line_total").alias(name),
                                               F.count("*").alias("_n_lines"))


SALES_DETAIL_COLUMNS = [
    "sales_order_id", "order_date", "due_date", "ship_date", "order_status", "sales_person_name",
    "sales_order_detail_id", "order_qty", "unit_price", "unit_price_discount", "line_total",
    "sales_order_total", "territory_name", "territory_group", "country_region_name", "name",
    "standard_cost", "list_price", "days_to_manufacture", "product_line", "product_class",
    "product_style", "product_subcategory", "product_category",
]


def sales_detail(t: SalesTables, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """The 24-column sales-line report: one row per surviving line, with its order's total over
    the surviving lines.

    Orders with more than `hot_rows` surviving lines join their lines through a broadcast.
    """
    lines = lines_with_product(t)
    totals = order_totals(lines)
    headers = orders_with_salesperson(t)
    # One row per order that has a surviving line: header, salesperson and total.
    orders = headers.join(totals, "sales_order_id", "inner")
    hot = hot_key_rows(totals, "_n_lines", hot_rows)
    # The hot orders' rows come from a broadcast of the few hot totals into the header scan.
    hot_orders = headers.join(F.broadcast(hot), "sales_order_id", "inner")
    return join_keyed(lines, orders, "sales_order_id", hot, hot_orders).select(*SALES_DETAIL_COLUMNS)


# -- single steps of the report ---------------------------------------------------------------

def join_order_header(t: SalesTables) -> DataFrame:
    lines = t.lines.select("sales_order_detail_id", "sales_order_id", "product_id", "order_qty",
                           "line_total")
    h = t.headers.select("sales_order_id", "order_date", "due_date", "ship_date", "status",
                         "sales_person_id")
    return lines.join(h, "sales_order_id", "inner").select(
        "sales_order_detail_id", "sales_order_id", "product_id", "order_qty", "line_total",
        "order_date", "due_date", "ship_date", "status", "sales_person_id")


def join_product_hierarchy(t: SalesTables) -> DataFrame:
    lines = t.lines.select("sales_order_detail_id", "sales_order_id", "product_id")
    dim = product_dimension(t).select("product_id", F.col("name").alias("product_name"),
                                      "product_subcategory", "product_category")
    return lines.join(broadcast_if_small(dim, bounded_by=_product_tables(t)), "product_id", "inner").select(
        "sales_order_detail_id", "sales_order_id", "product_id", "product_name",
        "product_subcategory", "product_category")


def join_salesperson(t: SalesTables) -> DataFrame:
    return orders_with_salesperson(t).select("sales_order_id", "sales_person_id", "sales_person_name")


def join_territory(t: SalesTables) -> DataFrame:
    return orders_with_salesperson(t).select("sales_order_id", "territory_name", "territory_group",
                                             "country_region_name")


def order_total_window(t: SalesTables, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Every order line with the total of all lines sharing its sales_order_id (headers unchecked).

    The per-order totals are a partial aggregate joined back to the lines, with orders of more
    than `hot_rows` lines joined through a broadcast (see `sales_detail`).
    """
    lines = t.lines.select("sales_order_detail_id", "sales_order_id", "line_total")
    totals = order_totals(lines)
    hot = hot_key_rows(totals, "_n_lines", hot_rows)
    return join_keyed(lines, totals, "sales_order_id", hot, hot).select(
        "sales_order_detail_id", "sales_order_id", "line_total", "sales_order_total")


def order_status_labels(t: SalesTables) -> DataFrame:
    return t.headers.select("sales_order_id", "status", decode_order_status("status").alias("order_status"))


def product_code_labels(t: SalesTables) -> DataFrame:
    return t.products.select(
        "product_id",
        decode_product_line("product_line").alias("product_line"),
        decode_product_class("class").alias("product_class"),
        decode_product_style("style").alias("product_style"))


def sales_detail_dropped_lines(t: SalesTables) -> DataFrame:
    """Lines the report drops, with the first failing link: no_order, no_product,
    no_subcategory or no_category."""
    lines = t.lines.select("sales_order_detail_id", "sales_order_id", "product_id")
    order_keys = t.headers.select(F.col("sales_order_id").alias("_order_id"), F.lit(True).alias("_has_order"))
    p = t.products.select("product_id", "product_subcategory_id")
    s = t.subcategories.select(F.col("product_subcategory_id").alias("_subcategory_id"), "product_category_id")
    c = t.categories.select(F.col("product_category_id").alias("_category_id"))
    chain = (p.join(s, p["product_subcategory_id"] == s["_subcategory_id"], "left")
             .join(c, F.col("product_category_id") == c["_category_id"], "left")
             .select("product_id", F.lit(True).alias("_has_product"),
                     F.col("_subcategory_id").isNotNull().alias("_has_subcategory"),
                     F.col("_category_id").isNotNull().alias("_has_category")))
    joined = (lines.join(order_keys, lines["sales_order_id"] == order_keys["_order_id"], "left")
              .join(broadcast_if_small(chain, bounded_by=_product_tables(t)), "product_id", "left"))
    reason = (F.when(F.col("_has_order").isNull(), F.lit("no_order"))
              .when(F.col("_has_product").isNull(), F.lit("no_product"))
              .when(~F.col("_has_subcategory"), F.lit("no_subcategory"))
              .when(~F.col("_has_category"), F.lit("no_category")))
    return joined.select("sales_order_detail_id", "sales_order_id", "product_id", reason.alias("reason")) \
        .where(F.col("reason").isNotNull())


def order_line_duplicates(t: SalesTables) -> DataFrame:
    """Line ids occurring in two or more rows, and whether those rows are identical.

    A count per id (a narrow partial aggregate) finds the repeated ids; only their rows are then
    grouped on every column, and the rows are identical when they form one distinct row. No
    row is compared pairwise, and the full rows of unrepeated ids are never shuffled.
    """
    lines = t.lines
    key = "sales_order_detail_id"
    repeated = (lines.groupBy(key).agg(F.count("*").alias("copies"))
                .where(F.col("copies") >= 2))
    candidates = lines.join(repeated.select(key), key, "left_semi")
    variants = (candidates.groupBy(*lines.columns).agg(F.count("*").alias("_n"))
                .groupBy(key).agg(F.count("*").alias("_variants")))
    return repeated.join(variants, key, "inner").select(
        key, "copies", (F.col("_variants") == 1).alias("identical"))


def order_size_histogram(t: SalesTables) -> DataFrame:
    """Orders per line count (all lines, headers unchecked), with their revenue."""
    sizes = t.lines.groupBy("sales_order_id").agg(F.count("*").alias("n_lines"),
                                                  F.sum("line_total").alias("revenue"))
    return sizes.groupBy("n_lines").agg(F.count("*").alias("n_orders"),
                                        F.sum("revenue").alias("revenue"))


# -- rollups of the report's lines -------------------------------------------------------------

def revenue_by_category_year(t: SalesTables) -> DataFrame:
    kept = surviving_lines(t)
    return (kept.groupBy("product_category", F.year("order_date").cast("int").alias("year"))
            .agg(F.sum("line_total").alias("revenue"), F.count("*").alias("n_lines"),
                 F.countDistinct("sales_order_id").alias("n_orders")))


def revenue_by_territory(t: SalesTables) -> DataFrame:
    kept = surviving_lines(t)
    return (kept.groupBy("territory_group", "territory_name", "country_region_name")
            .agg(F.sum("line_total").alias("revenue"),
                 F.countDistinct("sales_order_id").alias("n_orders")))


def top_salespeople(t: SalesTables, n: int = 10) -> DataFrame:
    kept = surviving_lines(t).where(F.col("sales_person_id").isNotNull())
    revenue = kept.groupBy("sales_person_id", "sales_person_name").agg(
        F.sum("line_total").alias("revenue"))
    return top_n_with_ties(revenue, "revenue", n, rank_name="rank")


def top_products_by_revenue(t: SalesTables, n: int = 10) -> DataFrame:
    kept = surviving_lines(t)
    revenue = kept.groupBy("product_id", "name").agg(
        F.sum("line_total").alias("revenue"), F.sum("order_qty").cast("bigint").alias("units"))
    return top_n_with_ties(revenue, "revenue", n, rank_name="rank")


def revenue_by_month_status(t: SalesTables) -> DataFrame:
    """Orders, lines and revenue per order month and status label, over lines that have an order."""
    lines = t.lines.select("sales_order_id", "line_total")
    h = t.headers.select("sales_order_id", "order_date", "status")
    joined = lines.join(h, "sales_order_id", "inner")
    month = F.trunc(F.to_date("order_date"), "month").alias("month")
    return (joined.groupBy(month, decode_order_status("status").alias("order_status"))
            .agg(F.countDistinct("sales_order_id").alias("n_orders"), F.count("*").alias("n_lines"),
                 F.sum("line_total").alias("revenue")))


def approx_line_total_quantiles(t: SalesTables, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of line_total per category over the kept lines.

    percentile_approx keeps a bounded sketch per group (rank error about 1/accuracy) that merges
    across tasks, so no group is sorted as a whole.
    """
    kept = lines_with_product(t).join(t.headers.select("sales_order_id"), "sales_order_id", "left_semi")
    q = F.percentile_approx("line_total", [0.5, 0.9], accuracy)
    return (kept.groupBy("product_category").agg(q.alias("_q"), F.count("*").alias("n_lines"))
            .select("product_category", F.col("_q")[0].cast("double").alias("p50"),
                    F.col("_q")[1].cast("double").alias("p90"), "n_lines"))


def approx_distinct_customers_by_month(headers: DataFrame, rsd: float = 0.01) -> DataFrame:
    month = F.trunc(F.to_date("order_date"), "month").alias("month")
    return headers.groupBy(month).agg(
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("approx_customers"),
        F.count("*").alias("n_orders"))


# -- runners over a folder of tables ---------------------------------------------------------

def load_sales_tables(spark, root: str) -> SalesTables:
    from ledgerlark.tables import SALES_TABLES, read_tables
    return SalesTables(read_tables(spark, root, SALES_TABLES))


def run_sales_detail(spark, root: str) -> DataFrame:
    return sales_detail(load_sales_tables(spark, root))


def run_join_order_header(spark, root: str) -> DataFrame:
    return join_order_header(load_sales_tables(spark, root))


def run_join_product_hierarchy(spark, root: str) -> DataFrame:
    return join_product_hierarchy(load_sales_tables(spark, root))


def run_join_salesperson(spark, root: str) -> DataFrame:
    return join_salesperson(load_sales_tables(spark, root))


def run_join_territory(spark, root: str) -> DataFrame:
    return join_territory(load_sales_tables(spark, root))


def run_order_total_window(spark, root: str) -> DataFrame:
    return order_total_window(load_sales_tables(spark, root))


def run_decode_order_status(spark, root: str) -> DataFrame:
    return order_status_labels(load_sales_tables(spark, root))


def run_decode_product_codes(spark, root: str) -> DataFrame:
    return product_code_labels(load_sales_tables(spark, root))


def run_salesperson_names(spark, root: str) -> DataFrame:
    return salesperson_names(load_sales_tables(spark, root))


def run_salesperson_chain_gaps(spark, root: str) -> DataFrame:
    return salesperson_chain_gaps(load_sales_tables(spark, root))


def run_sales_detail_dropped_lines(spark, root: str) -> DataFrame:
    return sales_detail_dropped_lines(load_sales_tables(spark, root))


def run_order_line_duplicates(spark, root: str) -> DataFrame:
    return order_line_duplicates(load_sales_tables(spark, root))


def run_order_size_histogram(spark, root: str) -> DataFrame:
    return order_size_histogram(load_sales_tables(spark, root))


def run_revenue_by_category_year(spark, root: str) -> DataFrame:
    return revenue_by_category_year(load_sales_tables(spark, root))


def run_revenue_by_territory(spark, root: str) -> DataFrame:
    return revenue_by_territory(load_sales_tables(spark, root))


def run_top_salespeople(spark, root: str) -> DataFrame:
    return top_salespeople(load_sales_tables(spark, root))


def run_top_products_by_revenue(spark, root: str) -> DataFrame:
    return top_products_by_revenue(load_sales_tables(spark, root))


def run_revenue_by_month_status(spark, root: str) -> DataFrame:
    return revenue_by_month_status(load_sales_tables(spark, root))


def run_approx_line_total_quantiles(spark, root: str) -> DataFrame:
    return approx_line_total_quantiles(load_sales_tables(spark, root))


def run_approx_distinct_customers_by_month(spark, root: str) -> DataFrame:
    from ledgerlark.tables import read_table
    return approx_distinct_customers_by_month(read_table(spark, root, "order_headers"))
