"""Navigation analytics: page transitions, checkout paths and product co-occurrence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.text import is_product_url, non_empty, extract_page
from footfall.functions.time import seconds_between
from footfall.operators.cooccurrence import top_cooccurring_items
from footfall.operators.graph import page_rank, propagate
from footfall.operators.joins import lookup, with_group_totals
from footfall.operators.ordered import with_lag_or_lead
from footfall.operators.ranking import top_per_group
from footfall.schemas import CHECKOUT, PAGE_VIEW
from footfall.sources.scratch import materialize

_VIEW_ORDER = ("event_time", "event_id", "page")
_EDGE_COLUMNS = ("source", "target", "weight")


def _session_events(events: DataFrame, event_type: str) -> DataFrame:
    return events.filter((F.col("event_type") == event_type) & non_empty("session_id"))


def _page_views(events: DataFrame) -> DataFrame:
    views = _session_events(events, PAGE_VIEW).withColumn("page", extract_page())
    return views.select("session_id", *_VIEW_ORDER).distinct()


def _with_next_view(views: DataFrame) -> DataFrame:
    lead_columns = {"next_page": "page", "next_time": "event_time"}
    return with_lag_or_lead(
        views, ["session_id"], _VIEW_ORDER, lead_columns, following=True
    )


def _first_checkouts(events: DataFrame) -> DataFrame:
    checkouts = _session_events(events, CHECKOUT)
    return checkouts.groupBy("session_id").agg(F.min("event_time").alias("checkout_at"))


def _views_before_checkout(views: DataFrame) -> DataFrame:
    """Return views before `checkout_at`, if set, keeping the last of consecutive page repeats."""
    is_before_checkout = F.col("checkout_at").isNull() | (
        F.col("event_time") < F.col("checkout_at")
    )
    return _with_next_view(views.filter(is_before_checkout)).filter(
        ~F.col("page").eqNullSafe(F.col("next_page"))
    )


def page_transitions(events: DataFrame) -> DataFrame:
    """Compute page-to-page transition counts and shares. A null `to_page` marks an exit."""
    transitions = (
        _with_next_view(_page_views(events))
        .groupBy(F.col("page").alias("from_page"), F.col("next_page").alias("to_page"))
        .agg(
            F.count("*").alias("moves"),
            F.avg(seconds_between("event_time", "next_time")).alias("mean_seconds"),
        )
    )
    share = (F.col("moves") / F.col("total")).alias("share")
    with_totals = with_group_totals(
        materialize(transitions), ["from_page"], F.sum("moves").alias("total")
    )
    return with_totals.select("from_page", "to_page", "moves", share, "mean_seconds")


def paths_to_checkout(events: DataFrame, length: int = 3) -> DataFrame:
    """Count sessions by the sequence of the last `length` pages before their first checkout."""
    checkouts = materialize(_first_checkouts(events))
    prior_views = _views_before_checkout(
        lookup(_page_views(events), checkouts, ["session_id"])
    )
    latest_first = [F.desc(column) for column in _VIEW_ORDER]
    ordered_pages = F.sort_array(
        F.collect_list(F.struct("from_end", "page")), asc=False
    )
    paths = (
        top_per_group(prior_views, ["session_id"], latest_first, length, "from_end")
        .groupBy("session_id")
        .agg(F.array_join(ordered_pages["page"], " > ").alias("path"))
    )
    return (
        checkouts.join(paths, "session_id", "left")
        .groupBy(F.coalesce("path", F.lit("")).alias("path"))
        .agg(F.count("*").alias("sessions"))
        .withColumn("share", F.col("sessions") / checkouts.agg(F.count("*")).scalar())
    )


def page_importance(events: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute the PageRank of every viewed page, using transition counts as edge weights."""
    transitions = materialize(
        _with_next_view(_page_views(events))
        .groupBy(F.col("page").alias("source"), F.col("next_page").alias("target"))
        .agg(F.count("*").alias("weight"))
    )
    pages = transitions.select(F.col("source").alias("node")).distinct()
    edges = transitions.filter(F.col("source") != F.col("target"))
    return page_rank(pages, edges, damping).withColumnRenamed("node", "page")


def conversion_probability(events: DataFrame, horizon: int = 20) -> DataFrame:
    """Compute the probability that a random walk from each page checks out within `horizon` steps.

    Each page's immediate checkout probability is propagated backwards along observed transitions.
    """
    views = lookup(
        _page_views(events), _first_checkouts(events), ["session_id"], "left"
    )
    is_drop_off = F.col("next_page").isNull() & F.col("checkout_at").isNull()
    transitions = materialize(
        _views_before_checkout(views)
        .groupBy("page", "next_page", is_drop_off.alias("lost"))
        .agg(F.count("*").alias("taken"))
    )
    page_totals = transitions.groupBy("page").agg(F.sum("taken").alias("moves"))
    with_totals = lookup(transitions.filter(~F.col("lost")), page_totals, ["page"])
    reversed_edges = materialize(
        with_totals.select("next_page", "page", F.col("taken") / F.col("moves")).toDF(
            *_EDGE_COLUMNS
        )
    )
    initial_probs = (
        reversed_edges.filter(F.isnull("source"))
        .select("target", "weight")
        .toDF("node", "value")
    )
    conversion_probs = propagate(initial_probs, reversed_edges.dropna(), horizon).toDF(
        "page", "probability"
    )
    return page_totals.join(conversion_probs, "page", "left").fillna(
        0.0, ["probability"]
    )


def products_viewed_together(events: DataFrame, count: int = 5) -> DataFrame:
    """Return the top `count` co-viewed products for each product, ranked by shared sessions.

    `lift` is the ratio of observed co-occurrence to that expected if the views were independent.
    """
    basket_items = materialize(
        events.filter(non_empty("session_id") & is_product_url())
        .select(F.col("session_id").alias("basket"), extract_page().alias("item"))
        .distinct()
    )
    item_counts = basket_items.groupBy("item").count()
    pairs = lookup(
        top_cooccurring_items(basket_items, count),
        item_counts.toDF("item", "item_reach"),
        ["item"],
    )
    pairs = lookup(pairs, item_counts.toDF("other", "other_reach"), ["other"])
    total_sessions = basket_items.agg(F.count_distinct("basket")).scalar()
    lift = (
        F.col("baskets") / F.col("item_reach") * total_sessions / F.col("other_reach")
    )
    return pairs.select("item", "rank", "other", "baskets", lift).toDF(
        "product", "pair_rank", "other_product", "sessions", "lift"
    )
