"""Pack rules, which map each delivered pack to the product and quantity it contains."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dayshelf.columns import PRODUCT_KEY, TENANT_COL
from dayshelf.functions.text import canonical_key
from dayshelf.operators.frames import keep_last_per_key
from dayshelf.storage.scratch import checkpoint


def normalize_pack_rules(pack_rules: DataFrame) -> DataFrame:
    """Normalise rules to ``number_product`` (the pack), ``content`` and ``factor``, dropping those without a pack.

    A missing content defaults to the pack's own product number, and a missing factor defaults to 1.
    """
    keyed_rules = pack_rules.withColumns(
        {
            "number_product": canonical_key("number_product_delivery"),
            "content": canonical_key("number_product_sales"),
        }
    )
    return keyed_rules.filter("number_product IS NOT NULL").selectExpr(
        f"tenant AS {TENANT_COL}",
        "number_product",
        "ifnull(content, number_product) AS content",
        "CAST(ifnull(factor, 1) AS decimal(10,4)) AS factor",
        "source_file",
        "line_no",
    )


def get_active_rules(pack_rules: DataFrame) -> DataFrame:
    """Return the latest rule for each tenant and pack."""
    return keep_last_per_key(
        normalize_pack_rules(pack_rules), PRODUCT_KEY, ["source_file", "line_no"]
    ).drop("source_file", "line_no")


def resolve_chains(pack_rules: DataFrame) -> DataFrame:
    """Resolve each pack through any nested packs to the product that is sold.

    Uses pointer jumping: each iteration joins an unresolved chain to the chain that starts where it ends,
    doubling its length, so n rules take about log2(n) iterations. While resolvable chains remain, each
    iteration resolves at least one, so any left after an iteration without progress lead into a cycle.
    """
    packs = pack_rules.selectExpr(
        TENANT_COL, "number_product AS content", "true AS holds_pack"
    )
    chains = checkpoint(
        pack_rules.join(packs, [TENANT_COL, "content"], "left").selectExpr(
            *PRODUCT_KEY,
            "content AS final_product",
            "1L AS hops",
            "double(factor) AS total_factor",
            "holds_pack IS NOT NULL AND content != number_product AS is_open",
        )
    )
    previous_count = None
    unresolved_count = chains.filter("is_open").count()
    while unresolved_count not in (0, previous_count):
        chains = checkpoint(
            chains.filter("NOT is_open").unionByName(_extend_chains(chains))
        )
        previous_count = unresolved_count
        unresolved_count = chains.filter("is_open").count()
    return chains.selectExpr(
        *PRODUCT_KEY,
        "IF(is_open, NULL, final_product) AS final_product",
        "int(IF(is_open, NULL, hops)) AS hops",
        "IF(is_open, NULL, total_factor) AS total_factor",
        "is_open AS in_cycle",
    )


def _extend_chains(chains: DataFrame) -> DataFrame:
    join_condition = expr(
        f"head.{TENANT_COL} = tail.{TENANT_COL} AND head.final_product = tail.number_product"
    )
    return (
        chains.filter("is_open")
        .alias("head")
        .join(chains.alias("tail"), join_condition)
        .selectExpr(
            f"head.{TENANT_COL}",
            "head.number_product",
            "tail.final_product",
            "head.hops + tail.hops AS hops",
            "head.total_factor * tail.total_factor AS total_factor",
            "tail.is_open",
        )
    )
