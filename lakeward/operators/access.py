"""Access governance: inherited collection roles and workspace access requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.functions import blank_to_null, lower_trim, strip_ws, utc_date
from lakeward.operators.audit import EXPORT_OPERATIONS, SHOWN_COPY, masked_address, nulls_last, ordered_value, pseudonym
from lakeward.session import checkpoint_root


def collection_closure(collections: DataFrame, extra_nodes: DataFrame | None = None) -> DataFrame:
    """(account_id, collection, ancestor, distance) for every collection and each of
    its ancestors, itself included at distance 0.

    Built by path doubling: each round joins the pairs found so far with
    themselves, so after round k every pair up to 2^k levels apart is known
    with its shortest distance (a shortest path splits at its middle into
    two shortest halves).  Chains of any depth take about log2(depth) + 2
    rounds.  A round that adds no pair ends the loop, which also ends it on
    a cycle in the parent links.  Each round is checkpointed to the shared
    checkpoint folder, so the plan stays short and survives lost executors.
    """
    checkpoint_root(collections.sparkSession)
    parent = (
        collections.filter(F.col("collection").isNotNull())
        .groupBy("account_id", "collection").agg(F.min("parent").alias("parent"))
    )
    nodes = parent.select("account_id", "collection")
    if extra_nodes is not None:
        nodes = nodes.unionByName(extra_nodes.select("account_id", "collection")).distinct()
    keys = ["account_id", "collection", "ancestor"]
    selves = nodes.select("account_id", "collection", F.col("collection").alias("ancestor"), F.lit(0).alias("distance"))
    links = parent.filter(F.col("parent").isNotNull()).select(
        "account_id", "collection", F.col("parent").alias("ancestor"), F.lit(1).alias("distance")
    )
    found = selves.unionByName(links).groupBy(*keys).agg(F.min("distance").alias("distance")).checkpoint()
    pairs = found.count()
    while True:
        near = found.select("account_id", "collection", F.col("ancestor").alias("mid"), F.col("distance").alias("d1"))
        far = found.select("account_id", F.col("collection").alias("mid"), "ancestor", F.col("distance").alias("d2"))
        joined = near.join(far, ["account_id", "mid"]).select(
            "account_id", "collection", "ancestor", (F.col("d1") + F.col("d2")).alias("distance")
        )
        nxt = found.unionByName(joined).groupBy(*keys).agg(F.min("distance").alias("distance")).checkpoint()
        grown = nxt.count()
        found = nxt
        if grown == pairs:
            return found
        pairs = grown


def effective_roles(collections: DataFrame, grants: DataFrame) -> DataFrame:
    """Roles in effect per principal and collection, inherited down the tree.

    ``granted_at`` is the nearest collection at or above holding the grant;
    ``redundant`` marks a direct grant that a strict ancestor also gives.
    """
    g = (
        grants.select("account_id", "principal", "collection", lower_trim(F.col("role")).alias("role"))
        .filter(F.col("principal").isNotNull() & F.col("collection").isNotNull() & F.col("role").isNotNull())
        .distinct()
    )
    closure = collection_closure(collections, g.select("account_id", "collection"))
    eff = g.withColumnRenamed("collection", "ancestor").join(closure, ["account_id", "ancestor"])
    return eff.groupBy("account_id", "principal", "collection", "role").agg(
        F.min_by("ancestor", F.struct("distance", "ancestor")).alias("granted_at"),
        (F.bool_or(F.col("distance") == 0) & F.bool_or(F.col("distance") > 0)).alias("redundant"),
    )


ROLES = ["Admin", "Contributor", "Member", "Viewer"]
ELEVATED_ROLES = ["Admin", "Contributor", "Member"]
DEFAULT_ROLE = "Viewer"
REQUIRED_FIELDS = [
    "request_id", "workflow_run_id", "task_id", "requestor_object_id", "requestor_email", "target_workspace_id",
]


def judged_requests(requests: DataFrame) -> DataFrame:
    """The request that counts for each request id, with its ``role`` and ``outcome``: rejected, held or granted.

    The latest copy of a request (highest page, then position) wins.  A
    missing field or unknown role rejects it; an elevated role without
    approval is held; anything else is granted.
    """
    latest = requests.groupBy("account_id", "request_id").agg(
        F.max_by(F.struct(*[c for c in requests.columns if c not in ("account_id", "request_id")]),
                 F.struct("page_no", "pos")).alias("r")
    ).select("account_id", "request_id", "r.*")
    raw = blank_to_null(strip_ws(F.col("requested_role")))
    canon = F.create_map(*[F.lit(x) for r in ROLES for x in (r.lower(), r)])
    role = F.coalesce(F.try_element_at(canon, F.lower(raw)), raw, F.lit(DEFAULT_ROLE))
    missing = None
    for c in REQUIRED_FIELDS:
        m = F.coalesce(F.col(c), F.lit("")) == ""
        missing = m if missing is None else (missing | m)
    outcome = (
        F.when(missing | ~role.isin(ROLES), F.lit("rejected"))
        .when(role.isin(ELEVATED_ROLES) & (F.coalesce(F.col("approved_at"), F.lit("")) == ""), F.lit("held"))
        .otherwise(F.lit("granted"))
    )
    return latest.withColumns({"role": role, "outcome": outcome})


def access_request_outcomes(requests: DataFrame) -> DataFrame:
    """Role and outcome per request id, see :func:`judged_requests`."""
    return judged_requests(requests).select("account_id", "request_id", "role", "outcome")


GRANT = ["account_id", "workspace_id", "principal_id", "role"]


def requested_grants(requests: DataFrame) -> DataFrame:
    """The granted requests: account_id, request_id, the grant that each asks for, and task_id."""
    return judged_requests(requests).filter("outcome = 'granted'").select(
        "account_id", "request_id", F.col("target_workspace_id").alias("workspace_id"),
        F.col("requestor_object_id").alias("principal_id"), "role", "task_id",
    )


def assign_roles(granted: DataFrame, held: DataFrame) -> DataFrame:
    """What carrying out ``granted`` requests does beside the grants already ``held``.

    ``result`` is ``assigned`` for the request that brings a new grant, the
    one with the smallest id if several ask for it, and ``already_held`` for
    every other one.  Both complete the request's task.
    """
    first = granted.groupBy(*GRANT).agg(F.min("request_id").alias("first"))
    new = first.join(held.select(*GRANT).distinct(), GRANT, "left_anti")
    result = F.when(F.col("first") == F.col("request_id"), "assigned").otherwise("already_held")
    return granted.join(new, GRANT, "left").select(
        "account_id", "request_id", "workspace_id", "principal_id", "role", "task_id", result.alias("result"))



def sensitive_use(audit: DataFrame, assets: DataFrame) -> DataFrame:
    """Successful use of sensitive ``assets`` (``asset_id, derived``) per UTC month and user.

    Columns: month, user_id, events, items, derived_items (sensitive only
    through lineage), exports and last_access.  Events count once, whatever
    their copies.
    """
    used = audit.filter("result_status = 'Succeeded'").join(assets, F.col("item_id") == F.col("asset_id"))
    month = F.trunc(utc_date(F.col("creation_time")), "month").alias("month")
    return used.groupBy(month, "user_id").agg(
        F.count_distinct("record_id").alias("events"),
        F.count_distinct("item_id").alias("items"),
        F.count_distinct(F.when(F.col("derived"), F.col("item_id"))).alias("derived_items"),
        F.count_distinct(F.when(F.col("operation").isin(EXPORT_OPERATIONS), F.col("record_id"))).alias("exports"),
        F.max("creation_time").alias("last_access"),
    )


#: Up to this many policies go to every task; more are joined by a shuffle.
BROADCAST_POLICIES = 10_000


def restricted_views(audit: DataFrame, policies: DataFrame) -> DataFrame:
    """What each principal may see of the audit log under its policy.

    ``policies`` has one row per principal: ``workload`` admits its rows (null
    admits all), ``hidden`` and ``masked`` list columns.  Hidden columns are
    null; masked users are salted hashes, masked addresses lose their last
    part and masked times their day.  Whoever has no policy sees nothing.  Of
    differing copies of an event the first admitted one counts.  Policies are
    joined to the rows by workload, so their number is not limited; as long as
    they are few, the log is shuffled only to find the first copies.
    """
    few = policies.limit(BROADCAST_POLICIES + 1).count() <= BROADCAST_POLICIES

    def joinable(rows: DataFrame) -> DataFrame:
        return F.broadcast(rows) if few else rows

    every = "every workload"
    rules = policies.select("principal", "hidden", "masked", F.coalesce(F.concat(F.lit("="), "workload"), F.lit(every)).alias("admits"))
    shown = ["creation_time", "operation", "user_id", "client_ip", "item_id"]
    rows = audit.select("record_id", "content_created_at", *shown, F.explode(F.array(F.concat(F.lit("="), "workload"), F.lit(every))).alias("admits"))
    # The order of copies contains every column shown, so its smallest value is the first copy itself.
    first = rows.join(joinable(rules), "admits").groupBy("principal", "record_id").agg(F.min(nulls_last(*SHOWN_COPY)).alias("e"))
    copies = first.select("principal", "record_id", *[ordered_value("e", SHOWN_COPY, c).alias(c) for c in shown])
    seen = copies.join(joinable(policies.select("principal", "hidden", "masked")), "principal")
    masks = {
        "creation_time": F.timestamp_micros(F.unix_date(F.trunc(utc_date(F.col("creation_time")), "year")).cast("bigint") * F.lit(86_400_000_000)),
        "user_id": pseudonym(F.col("user_id")),
        "client_ip": masked_address(F.col("client_ip")),
    }
    columns = []
    for c in shown:
        value = F.when(F.array_contains("masked", c), masks[c]).otherwise(F.col(c)) if c in masks else F.col(c)
        columns.append(F.when(~F.coalesce(F.array_contains("hidden", c), F.lit(False)), value).alias(c))
    return seen.select("principal", "record_id", *columns)
