"""What customers buy: products bought together, products that a segment favours, and personal recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rfmkit.operators.features import materialized

#: Invoices with more products than this are compared by groups of products, not pair by pair.
LARGE_INVOICE = 300


def pair_counts(baskets: DataFrame) -> DataFrame:
    """How many invoices hold both products (a < b), by pairing the products of each invoice."""
    one, other = baskets.withColumnRenamed("StockCode", "a"), baskets.withColumnRenamed("StockCode", "b")
    return one.join(other, "InvoiceNo").where("a < b").groupBy("a", "b").agg(F.count("*").alias("n"))


def both_ways(pairs: DataFrame) -> DataFrame:
    return pairs.union(pairs.select("b", "a", "n"))


def bought_together(clean: DataFrame, n: int = 10, large: int = LARGE_INVOICE) -> DataFrame:
    """The ``n`` products most often on the same invoices as each product; ties in binary order of the code.

    Very large invoices would give far too many pairs.  Products that appear on the same
    ones of them form a group and have the same number of these invoices in common with any
    other product.  So only groups are compared there, and each group proposes its ``n``
    best partners, which together with the partners from other invoices hold the overall best.
    """
    baskets = materialized(clean.select("InvoiceNo", "StockCode").distinct())
    totals = baskets.groupBy("StockCode").agg(F.count("*").alias("invoices"))
    sizes = baskets.groupBy("InvoiceNo").agg((F.count("*") > large).alias("large"))
    sized = materialized(baskets.join(sizes, "InvoiceNo"))
    pairs = both_ways(pair_counts(sized.where("NOT large").select("InvoiceNo", "StockCode")))

    alike = sized.where("large").groupBy("StockCode").agg(F.array_sort(F.collect_list("InvoiceNo")).alias("on"))
    # A group goes by its first product: pairs of groups are many, and a digest would be most of what they take.
    alike = materialized(alike.withColumn("group", F.min("StockCode").over(Window.partitionBy(F.sha2(F.to_json("on"), 256)))))
    groups = alike.where("StockCode = group").select(F.explode("on").alias("InvoiceNo"), "StockCode")
    shared = both_ways(pair_counts(groups)).union(groups.groupBy("StockCode").agg(F.count("*").alias("n")).select("StockCode", "StockCode", "n"))
    shared = materialized(shared.toDF("group", "other", "common"))
    # One more than asked for, since a product isn't its own partner.
    firsts = Window.partitionBy("group").orderBy("StockCode")
    members = alike.select("group", "StockCode").withColumn("k", F.row_number().over(firsts)).where(F.col("k") <= n + 1)
    best = Window.partitionBy("group").orderBy(F.desc("common"), "partner")
    proposed = shared.join(members.select(F.col("group").alias("other"), F.col("StockCode").alias("partner")), "other")
    proposed = proposed.withColumn("k", F.row_number().over(best)).where(F.col("k") <= n + 1).select("group", "partner")
    candidates = alike.select("group", "StockCode").join(proposed, "group").select(
        F.col("StockCode").alias("a"), F.col("partner").alias("b"), F.lit(0).cast("long").alias("n")).where("a <> b")

    group_of = lambda code, name: alike.select(F.col("StockCode").alias(code), F.col("group").alias(name))
    met = pairs.union(candidates).groupBy("a", "b").agg(F.sum("n").alias("n"))
    met = met.join(group_of("a", "group"), "a", "left").join(group_of("b", "other"), "b", "left").join(shared, ["group", "other"], "left")
    together = F.col("n") + F.coalesce("common", F.lit(0))
    order = Window.partitionBy("a").orderBy(F.desc("together"), "b")
    ranked = met.withColumn("together", together).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.join(totals, F.col("a") == F.col("StockCode")).select(
        "StockCode", "rank", F.col("b").alias("partner"), F.col("together").alias("invoices_together"), "invoices",
        (F.col("together") / F.col("invoices")).alias("share"),
    )


def segment_products(customers: DataFrame, clean: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products that each segment favours most: share of its customers who buy it less that of all customers.

    ``customers`` has CustomerID and prediction.  Within a segment both shares have a
    common denominator, so whole numbers are compared and near-ties come out right.
    """
    buyers = clean.select("CustomerID", "StockCode").distinct().join(customers.select("CustomerID", "prediction"), "CustomerID")
    counts = materialized(buyers.groupBy("prediction", "StockCode").agg(F.count("*").alias("buyers")))
    overall = counts.groupBy("StockCode").agg(F.sum("buyers").alias("all_buyers"))
    sizes = customers.groupBy("prediction").agg(F.count("*").alias("members"))
    everyone = customers.select(F.count("*")).scalar()
    exact = lambda c: c.cast("decimal(19,0)")
    joined = counts.join(overall, "StockCode").join(sizes, "prediction").withColumn("everyone", everyone)
    lead = exact(F.col("buyers")) * exact(F.col("everyone")) - exact(F.col("all_buyers")) * exact(F.col("members"))
    order = Window.partitionBy("prediction").orderBy(F.desc("lead"), "StockCode")
    return joined.withColumn("lead", lead).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select(
        "prediction", "rank", "StockCode", "buyers", (F.col("buyers") / F.col("members")).alias("segment_share"),
        (F.col("all_buyers") / F.col("everyone")).alias("overall_share"),
    )


def recommend_products(clean: DataFrame, partners: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products that go best with what each customer has bought, without those already bought.

    ``partners`` has the rows of :func:`bought_together`.  Every distinct product a customer
    bought votes for its partners; ties go to the partners met on more invoices, then to the
    first code.  Service codes, which don't start with a digit, vote but aren't recommended.

    Products bought count as candidates with a mark, so one aggregation both adds up the votes
    and leaves them out.
    """
    bought = materialized(clean.select("CustomerID", "StockCode").distinct())
    voted = bought.join(partners.select("StockCode", "partner", "invoices_together"), "StockCode").select(
        "CustomerID", F.col("partner").alias("StockCode"), F.lit(1).alias("vote"), "invoices_together")
    owned = bought.select("CustomerID", "StockCode", F.lit(None).cast("int"), F.lit(None).cast("long"))
    candidates = voted.union(owned).where(F.col("StockCode").rlike("^[0-9]")).groupBy("CustomerID", "StockCode").agg(
        F.count("vote").alias("votes"), F.sum("invoices_together").alias("together"), F.count("*").alias("rows"))
    order = Window.partitionBy("CustomerID").orderBy(F.desc("votes"), F.desc("together"), "StockCode")
    return candidates.where("rows = votes").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select(
        "CustomerID", "rank", "StockCode", "votes")
