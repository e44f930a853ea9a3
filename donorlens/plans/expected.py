"""What each member will probably give in the next year, learned from how earlier years continued."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.functions import columns as C
from donorlens.operators import relations as R
from donorlens.operators import sequences as S
from donorlens.sources import store
from donorlens.sources.tables import Tables

# Giving is summed per half-year, so that little more than a year of history is enough to learn from.
HALF = 365 * S.MICROS_PER_DAY // 2
# Ends of half-years, counted back from the run date, of which the year that followed is known and learned from.
LEARNED = [2, 3, 4]
# What the members of a group behave like: half-years since they last gave, in how many months of that one they gave,
# how late in it, and whether that was a monthly contribution.
GROUP = ["halves_ago", "months", "latest_month", "monthly"]
# The wider group, asked where the first has few members: one month of giving or several.
WIDER = ["halves_ago", "several"]


def _halves(t: Tables, ref) -> DataFrame:
    """Each member's giving per half-year before `ref`, number 0 the last.

    `steady` is what the half-year would have brought if every month with a gift had been the middle one, so that
    a single very large gift isn't taken for a habit.
    """
    charges = R.charges_with_detail(t, succeeded=True, unrefunded=True).where(F.col("creation_date") < ref).select(
        "id_charge", "id_customer", "creation_date", "amount", "description").distinct()
    ago = F.timestamp_diff("MICROSECOND", F.col("creation_date"), ref) - 1
    month = F.floor((ago % HALF) * 6 / HALF).cast("int")
    # Summed per customer record and month first: one with very many charges is a row a month.
    per_record = charges.groupBy("id_customer", F.floor(ago / HALF).alias("half"), month.alias("month")).agg(
        F.sum("amount").alias("dollars"), F.max(F.coalesce(C.is_recurring(), F.lit(False))).alias("monthly"))
    people = R.customers(t).select("id_customer", C.lower_email().alias("email"))
    per_month = per_record.join(people, "id_customer").groupBy("email", "half", "month").agg(
        F.coalesce(F.sum("dollars"), F.lit(0)).alias("dollars"), F.max("monthly").alias("monthly"))
    return per_month.groupBy("email", "half").agg(
        F.count("*").alias("months"), F.min("month").alias("month"), F.max("monthly").alias("monthly"),
        F.sum("dollars").alias("dollars"), C.money(F.median("dollars") * F.count("*")).alias("steady"))


def _states(halves: DataFrame) -> DataFrame:
    """Each member as seen at the end of half-year `seen`: its group, its last half-year with a gift, and the year that followed."""
    half, seen = F.col("half"), F.col("seen")
    last = F.min(F.when(half >= seen, F.struct("half", "months", "month", "monthly", "steady")))
    following = F.sum(F.when(half.between(seen - 2, seen - 1), F.col("steady")))
    states = halves.select("*", F.explode(F.array(*[F.lit(k) for k in [0, *LEARNED]])).alias("seen")).groupBy("email", "seen").agg(
        last.alias("last"), F.coalesce(following, F.lit(0)).alias("following"), F.max("half").alias("oldest"),
        F.coalesce(F.sum(F.when(half < 2, F.col("dollars"))), F.lit(0)).alias("given_before"))
    return states.where("last is not null").select(
        "email", "seen", "oldest", "given_before", F.least(F.col("last.half") - seen, F.lit(5)).alias("halves_ago"), F.col("last.months").alias("months"),
        F.least("last.month", F.lit(3)).alias("latest_month"), F.col("last.monthly").alias("monthly"),
        (F.col("last.months") > 1).alias("several"), F.col("last.steady").alias("base"), "following")


def _continued(states: DataFrame, group: list[str], name: str) -> DataFrame:
    """Per group, the dollars that followed for each dollar given, and the number of members behind it."""
    ratio = F.try_divide(F.sum("following").cast("double"), F.sum("base").cast("double"))
    return states.groupBy(*group).agg(F.struct(ratio.alias("ratio"), F.count("*").alias("n")).alias(name))


def expected_yearly_giving(t: Tables, as_of, tz: str = C.DEFAULT_TZ) -> DataFrame:
    """Members by what they will probably give in the 365 days from `as_of` on.

    Members are compared with those who had given in the same way a year and more earlier: what
    followed then for each dollar is expected to follow now. Small groups lean on a wider one. Only
    half-years that the charges cover whole are learned from; without any, members are expected to
    repeat their last year.
    """
    ref = C.utc_of_local(C.ReportWindow.of(as_of=as_of, tz=tz).as_of, tz)
    with store.staged(_states(_halves(t, ref))) as states:
        oldest = states.agg(F.max("oldest")).first()[0] or 0
        past, now = states.where((F.col("seen") > 0) & (F.col("seen") < oldest)), states.where("seen = 0")
        # A few hundred groups at most, whatever the number of members.
        now = now.join(_continued(past, GROUP, "close"), GROUP, "left").join(_continued(past, WIDER, "wide"), WIDER, "left")
        n = F.coalesce("close.n", F.lit(0))
        ratio = (n * F.coalesce("close.ratio", "wide.ratio", F.lit(0.0)) + F.col("wide.ratio")) / (n + 1)
        learned = F.coalesce(F.col("base").cast("double") * ratio, F.col("given_before").cast("double"))
        expected = now.select("email", C.money(F.col("given_before")).alias("given_before"), C.money(F.greatest(learned, F.lit(0.0))).alias("expected"))
        return S.global_position(expected, [F.desc("expected"), F.asc("email")]).withColumnRenamed("position", "rank")
