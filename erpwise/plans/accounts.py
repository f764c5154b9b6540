"""Accounts that may have been entered twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erpwise.operators.components import connected_components
from erpwise.plans.common import shape
from erpwise.session import checkpoint_dir
from erpwise.sources.tables import Tables, as_tables


def _accounts(t: Tables) -> DataFrame:
    """kind, account_id and the name to compare: lower case, with single spaces."""
    person = F.when(F.col("last_name").isNotNull(), F.concat_ws(" ", "first_name", "middle_name", "last_name"))
    named = [("store", "business_entity_id", F.col("name")), ("vendor", "business_entity_id", F.col("name")), ("sales_customer", "customer_id", person)]
    out = None
    for table, key, name in named:
        kind = F.lit(table.removeprefix("sales_")).alias("kind")
        part = t[table].select(kind, F.col(key).alias("account_id"), F.trim(F.regexp_replace(F.lower(name), " +", " ")).alias("name"))
        out = part if out is None else out.unionAll(part)
    return out.filter("name != '' and account_id is not null").groupBy("kind", "account_id").agg(F.min("name").alias("name"))


def _pieces(name: str) -> Column:
    """The distinct stretches of three characters, or the whole of a shorter name."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(name) - 2, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.col(name).substr(i, F.lit(3))))


def _similar(names: DataFrame) -> DataFrame:
    """Pairs (a, b) of ``node`` whose names share at least 80 % of their pieces and have the same numbers.

    Two such names must share one of the rarest fifth of their pieces, so only these are joined.  The place of a shared
    piece bounds how many can follow, which drops most other pairs before their pieces are compared.
    """
    numbers = F.array_join(F.regexp_extract_all("name", F.lit("[0-9]+"), F.lit(0)), ",")
    names = names.select("node", "kind", numbers.alias("numbers"), _pieces("name").alias("pieces"))
    single = names.select("*", F.explode("pieces").alias("piece"))
    counts = single.groupBy("kind", "piece").agg(F.count(F.lit(1)).alias("names"))
    rarest_first = F.array_sort(F.collect_list(F.struct("names", "piece")))["piece"]
    sorted_names = single.join(counts, ["kind", "piece"]).groupBy("node", "kind", "numbers").agg(rarest_first.alias("pieces"))
    n = F.size("pieces")
    rare = F.slice("pieces", 1, F.floor(n / 5).cast("int") + 1)
    entries = sorted_names.select("*", n.alias("n"), F.posexplode(rare).alias("place", "piece"))
    a, b = entries.alias("a"), entries.alias("b")
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("kind", "numbers", "piece")]
    needed = (F.col("a.n") + F.col("b.n")) * 4  # 80 % of all pieces are 4/9 of both counts together
    possible = F.least(F.col("a.n") - F.col("a.place"), F.col("b.n") - F.col("b.place")) * 9 >= needed
    alike = F.size(F.array_intersect("a.pieces", "b.pieces")) * 9 >= needed
    pairs = a.join(b, [*same, F.col("a.node") < F.col("b.node"), possible]).filter(alike)
    return pairs.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()


def duplicate_accounts(source: Tables | SparkSession, data_dir: str | None = None) -> DataFrame:
    """Stores, vendors and customers that are probably the same as another of their kind, by name.

    Names are alike if at least 80 % of their stretches of three characters are common to both and they hold the same
    numbers.  Case and extra spaces don't matter.  Accounts linked directly or through others form a group, which is named
    after its smallest id.  Accounts without a name, and customers without a last name, are left out.

    Equal names are one node of the graph, so a name that very many accounts share is compared once.
    """
    t = as_tables(source, data_dir)
    checkpoint_dir(t.spark)
    accounts = _accounts(t).checkpoint()
    names = accounts.groupBy("kind", "name").agg(F.min("account_id").alias("first_id"))
    names = names.withColumn("node", F.struct("kind", "first_id")).checkpoint()
    linked = connected_components(_similar(names)).select(F.col("id").alias("node"), F.col("component.first_id").alias("linked_id"))
    groups = names.join(linked, "node", "left").select("kind", "name", F.coalesce("linked_id", "first_id").alias("group_id"))
    grouped = accounts.join(groups, ["kind", "name"])
    sizes = grouped.groupBy("kind", "group_id").agg(F.count(F.lit(1)).alias("accounts")).filter("accounts > 1")
    return shape(grouped.join(sizes, ["kind", "group_id"]), "kind string, account_id bigint, group_id bigint, accounts bigint")


DUPLICATE_ACCOUNTS_SQL = """
WITH RECURSIVE named AS (
  SELECT 'store' AS kind, business_entity_id AS account_id, name FROM store
  UNION ALL SELECT 'vendor', business_entity_id, name FROM vendor
  UNION ALL SELECT 'customer', customer_id, concat_ws(' ', first_name, middle_name, last_name) FROM sales_customer WHERE last_name IS NOT NULL),
accounts AS (
  SELECT kind, account_id, min(trim(regexp_replace(lower(name), ' +', ' ', 'g'))) AS name
  FROM named WHERE trim(name) != '' AND account_id IS NOT NULL GROUP BY kind, account_id),
names AS (
  SELECT kind, name, min(account_id) AS id, regexp_extract_all(name, '[0-9]+') AS numbers,
         list_distinct([substring(name, i, 3) FOR i IN range(1, greatest(length(name) - 1, 2))]) AS pieces
  FROM accounts GROUP BY kind, name),
links AS (
  SELECT a.kind, a.id AS a, b.id AS b FROM names a JOIN names b ON a.kind = b.kind AND a.numbers = b.numbers
  WHERE 9 * len(list_intersect(a.pieces, b.pieces)) >= 4 * (len(a.pieces) + len(b.pieces))),
reached AS (SELECT kind, a, b FROM links UNION SELECT r.kind, r.a, l.b FROM reached r JOIN links l ON l.kind = r.kind AND l.a = r.b),
grouped AS (
  SELECT accounts.kind, account_id, (SELECT min(b) FROM reached r WHERE r.kind = names.kind AND r.a = names.id) AS group_id
  FROM accounts JOIN names ON names.kind = accounts.kind AND names.name = accounts.name)
SELECT kind, account_id, group_id, count(*) OVER (PARTITION BY kind, group_id) AS accounts
FROM grouped QUALIFY count(*) OVER (PARTITION BY kind, group_id) > 1"""
