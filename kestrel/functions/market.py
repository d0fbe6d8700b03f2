"""Day-ahead bidding and balancing settlement as column expressions.

The bid model for one hour: choose ``bid`` and ``down`` in [0, 1] and ``up``
in [-1, 0] with ``bid + up + down = rhs`` to maximise
``bid*spot + up*p_up + down*p_down``. No constraint links two hours, so the
linear programme splits into one tiny problem per row. Shifting ``s = up + 1``
turns it into a continuous knapsack: the three amounts ``s``, ``bid`` and
``down`` (each in [0, 1]) share ``rhs + 1``, and the best-paid amount fills
first. With ``rank`` the position of a price in descending order,
``amount = clip(rhs + 1 - rank, 0, 1)``. Equal prices rank up first, then
spot, then down, which makes the optimum unique. No solver, no shuffle:
the whole thing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def clip01(x: str | Column) -> Column:
    """Clamp to [0, 1] keeping null as null (``least``/``greatest`` would turn null into a bound)."""
    c = _c(x)
    return F.when(c < 0, F.lit(0.0)).when(c > 1, F.lit(1.0)).otherwise(c)


def _fill(total: Column, rank: Column) -> Column:
    v = total - rank
    return F.when(v < 0, F.lit(0.0)).when(v > 1, F.lit(1.0)).otherwise(v)


def optimal_bid(rhs: str | Column, spot: str | Column, p_up: str | Column,
                p_down: str | Column) -> dict[str, Column]:
    """Optimal ``bid``, ``up``, ``down`` and ``objective`` for right-hand side ``rhs``.

    Feasible only for ``rhs`` in [-1, 2]; outside it every output is null.
    """
    r, s, u, d = _c(rhs), _c(spot), _c(p_up), _c(p_down)
    total = r + 1
    rank_up = (s > u).cast("double") + (d > u).cast("double")
    rank_spot = (u >= s).cast("double") + (d > s).cast("double")
    rank_down = (u >= d).cast("double") + (s >= d).cast("double")
    feasible = (r >= -1) & (r <= 2)
    up = F.when(feasible, _fill(total, rank_up) - 1)
    bid = F.when(feasible, _fill(total, rank_spot))
    down = F.when(feasible, _fill(total, rank_down))
    objective = bid * s + up * u + down * d
    return {"bid": bid, "up": up, "down": down, "objective": objective, "feasible": feasible}


def settle(bid: str | Column, actual: str | Column, spot: str | Column,
           p_up: str | Column, p_down: str | Column) -> dict[str, Column]:
    """Settle a bid against the actual output: shortfall at the up price, surplus at the down price."""
    b, a = _c(bid), _c(actual)
    diff = a - b
    up = F.when(diff < 0, diff).otherwise(F.lit(0.0))
    down = F.when(diff > 0, diff).otherwise(F.lit(0.0))
    revenue = b * _c(spot) + up * _c(p_up) + down * _c(p_down)
    return {"up": up, "down": down, "revenue": revenue}


def exact_sum(x: str | Column) -> Column:
    """Sum of doubles as decimals, so totals do not depend on addition order."""
    return F.sum(_c(x).cast("decimal(28,8)"))
