"""Classifications and shares used by the facts, marts and dashboards.

Each rule is a first-match CASE chain. A NULL comparison fails, so NULL input
lands in the last branch unless a rule says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.address import ColumnOrName, _col

# Delay buckets, earliest first: (upper bound in days, label). The label
# texts are the dashboard's own (Portuguese) category names.
DELAY_BUCKET_BOUNDS: tuple[tuple[float, str], ...] = (
    (-7.0, "7+ dias adiantado"),
    (0.0, "no prazo"),
    (3.0, "até 3 dias de atraso"),
    (7.0, "4 a 7 dias de atraso"),
)
DELAY_BUCKET_OVERFLOW = "mais de 7 dias de atraso"
DELAY_BUCKETS: tuple[str, ...] = tuple(b for _, b in DELAY_BUCKET_BOUNDS) + (DELAY_BUCKET_OVERFLOW,)

# Seller tiers, best first: (label, minimum mean score, minimum on-time rate).
SELLER_TIERS: tuple[tuple[str, float, float | None], ...] = (
    ("Excelente", 4.5, 0.9),
    ("Bom", 4.0, 0.75),
    ("Regular", 3.0, None),
)
SELLER_TIER_FALLBACK = "Crítico"

ROUTE_ARROW = " → "


def delay_bucket(delay_days: ColumnOrName) -> Column:
    """Delay bucket of a fractional delay in days (positive is late). NULL
    delay falls in the last bucket, and so does anything over seven days."""
    d = _col(delay_days)
    expr = None
    for bound, label in DELAY_BUCKET_BOUNDS:
        cond = d <= F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(DELAY_BUCKET_OVERFLOW)


def delivery_route(seller_state: ColumnOrName, customer_state: ColumnOrName) -> Column:
    """'SP → RJ'. A NULL side is left out together with the arrow; both NULL
    give the empty string."""
    return F.concat_ws(ROUTE_ARROW, _col(seller_state), _col(customer_state))


def review_sentiment(score: ColumnOrName) -> Column:
    """'positive' for 4 and up, 'neutral' for 3, otherwise (NULL too) 'negative'."""
    s = _col(score)
    return F.when(s >= 4, "positive").when(s == 3, "neutral").otherwise("negative")


def has_comment(message: ColumnOrName) -> Column:
    """The message is present and not empty after trimming spaces; never NULL."""
    m = _col(message)
    return F.coalesce(m.isNotNull() & (F.trim(m) != ""), F.lit(False))


def nps_category(score: ColumnOrName) -> Column:
    """Score 5 'promoter', 4 'passive', anything else (NULL too) 'detractor'."""
    s = _col(score)
    return F.when(s >= 5, "promoter").when(s >= 4, "passive").otherwise("detractor")


def nps_contribution(category: ColumnOrName) -> Column:
    """100 for a promoter, 0 for a passive, -100 otherwise; its mean is the NPS."""
    c = _col(category)
    return (
        F.when(c == "promoter", F.lit(100))
        .when(c == "passive", F.lit(0))
        .otherwise(F.lit(-100))
        .cast("int")
    )


def seller_tier(score: ColumnOrName, on_time_rate: ColumnOrName) -> Column:
    """Tier of a seller-month from mean score and on-time rate, first match."""
    s, r = _col(score), _col(on_time_rate)
    expr = None
    for label, min_score, min_rate in SELLER_TIERS:
        cond = s >= F.lit(min_score)
        if min_rate is not None:
            cond = cond & (r >= F.lit(min_rate))
        # A NULL comparison fails the branch.
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(SELLER_TIER_FALLBACK)


def safe_share(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """``part / whole`` as a double when ``whole > 0``; 0.0 otherwise, NULL
    ``whole`` included."""
    p, w = _col(part), _col(whole)
    return F.when(w > 0, p.cast("double") / w.cast("double")).otherwise(F.lit(0.0))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is 0
    or NULL (never an error under ANSI mode)."""
    n, d = _col(numerator), _col(denominator)
    return F.when(d != 0, n.cast("double") / d.cast("double"))
