"""Analyses over the job outputs: per-doctor, per-hospital and per-day summaries.

Each function takes the output tables it reads, so it runs the same on freshly computed
DataFrames or on stored tables.  Aggregations run before joins wherever a join key can
be hot (a popular hospital, a very active doctor), so no skewed key meets a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetables.functions.dates import relative_date
from pagetables.functions.urls import info_url
from pagetables.operators.rows import usable_key

SERVICE_FIELDS = ["online_consult", "personal_dc", "oder", "doc_team", "doc_group", "attribution"]


def doctor_affiliations(affiliations: DataFrame) -> DataFrame:
    """One row per doctor id: title and hospital, which all rows of an id share."""
    return affiliations.where(F.col("doctor_id").isNotNull()).groupBy("doctor_id").agg(
        F.max("doc_title").alias("doc_title"), F.max("hosp_id").alias("hosp_id")
    )


def doctor_summary(doctor_list: DataFrame, affiliations: DataFrame, articles: DataFrame,
                   votes: DataFrame, gifts: DataFrame) -> DataFrame:
    """One row per listed doctor id: title, hospital, article, read, vote and gift totals."""
    ids = doctor_list.where(F.col("doctor_id").isNotNull()).groupBy("doctor_id").agg(
        F.count(F.lit(1)).alias("_listed")
    )
    aff = doctor_affiliations(affiliations)
    per_link = articles.where(F.col("article_link").isNotNull() & F.col("doctor_id").isNotNull()).groupBy(
        "doctor_id", "article_link").agg(F.max("read_account").alias("_reads"))
    art = per_link.groupBy("doctor_id").agg(F.count(F.lit(1)).alias("articles"), F.sum("_reads").alias("reads"))
    vot = votes.groupBy("doctor_id").agg(F.count(F.lit(1)).alias("votes"))
    gft = gifts.groupBy("doctor_id").agg(F.count(F.lit(1)).alias("_gifts"))
    out = ids.join(aff, "doctor_id", "left").join(art, "doctor_id", "left").join(vot, "doctor_id", "left").join(
        gft, "doctor_id", "left")
    return out.select(
        "doctor_id", "doc_title", "hosp_id",
        F.coalesce("articles", F.lit(0)).cast("bigint").alias("articles"),
        F.col("reads").cast("bigint").alias("reads"),
        F.coalesce("votes", F.lit(0)).cast("bigint").alias("votes"),
        F.coalesce(F.col("_gifts") / F.col("_listed"), F.lit(0)).cast("bigint").alias("gifts"),
    )


def hospital_doctor_counts(affiliations: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Distinct doctors (and titled ones) per hospital id, with the hospital's name and grade."""
    pairs = affiliations.where(F.col("hosp_id").isNotNull() & F.col("doctor_id").isNotNull()).groupBy(
        "hosp_id", "doctor_id").agg(F.max(usable_key("doc_title").cast("int")).alias("_t"))
    ids = affiliations.where(F.col("hosp_id").isNotNull()).select("hosp_id").distinct()
    counts = pairs.groupBy("hosp_id").agg(F.count(F.lit(1)).alias("doctors"), F.sum("_t").alias("titled"))
    names = hospitals.select("hosp_id", "hosp_name", "hosp_level")
    return ids.join(counts, "hosp_id", "left").join(names, "hosp_id", "left").select(
        "hosp_id", "hosp_name", "hosp_level",
        F.coalesce("doctors", F.lit(0)).cast("bigint").alias("doctors"),
        F.coalesce("titled", F.lit(0)).cast("bigint").alias("titled"),
    )


def vote_satisfaction_by_hospital(votes: DataFrame, affiliations: DataFrame) -> DataFrame:
    """Per hospital: votes, rated votes and the share rating the effect satisfied."""
    per_doctor = votes.groupBy("doctor_id").agg(
        F.count(F.lit(1)).alias("votes"),
        F.count_if(usable_key("effect") & (F.col("effect") != "还不知道")).alias("rated"),
        F.count_if(F.col("effect").isin("满意", "很满意")).alias("satisfied"),
    )
    pairs = affiliations.where(F.col("hosp_id").isNotNull()).select("doctor_id", "hosp_id").distinct()
    g = per_doctor.join(pairs, "doctor_id").groupBy("hosp_id").agg(
        F.sum("votes").cast("bigint").alias("votes"), F.sum("rated").cast("bigint").alias("rated"),
        F.sum("satisfied").cast("bigint").alias("satisfied"),
    ).where(F.col("votes") > 0)
    return g.withColumn("share", F.when(F.col("rated") > 0, F.col("satisfied") / F.col("rated")))


def top_articles(articles: DataFrame, k: int = 100) -> DataFrame:
    """The k most-read articles, ties sharing a rank and all kept."""
    per = articles.where(F.col("article_link").isNotNull() & F.col("read_account").isNotNull()).groupBy(
        "doctor_id", "article_link").agg(F.max(F.struct("read_account", "article_title")).alias("_b"))
    per = per.select("doctor_id", "article_link", F.col("_b.article_title").alias("article_title"),
                     F.col("_b.read_account").alias("read_account"))
    return rank_top(per, "read_account", k).select("rank", "doctor_id", "article_link", "article_title", "read_account")


def rank_top(df: DataFrame, score: str, k: int) -> DataFrame:
    """Rows whose rank (1 + number of rows with a larger score) is at most k.

    The k-th largest distinct score is found with a bounded top-k (k values), so no
    single partition holds the whole table; ties at the cut are all kept.
    """
    scores = df.groupBy(score).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.orderBy(F.col(score).desc()).rowsBetween(Window.unboundedPreceding, -1)
    # at most k distinct scores can have rank <= k
    top = scores.orderBy(F.col(score).desc()).limit(k)
    ranked = top.withColumn("rank", (F.coalesce(F.sum("_c").over(w), F.lit(0)) + 1).cast("bigint"))
    ranked = ranked.where(F.col("rank") <= k).select(score, "rank")
    return df.join(F.broadcast(ranked), score)


def article_reads_by_doctor(articles: DataFrame) -> DataFrame:
    """Per doctor: articles, total and median reads, paid articles and their share."""
    base = articles.where(F.col("article_link").isNotNull() & F.col("doctor_id").isNotNull()).select(
        "doctor_id", "article_link", "label", "read_account").distinct()
    g = base.groupBy("doctor_id").agg(
        F.count_distinct("article_link").alias("articles"),
        F.sum("read_account").cast("bigint").alias("reads"),
        # exact lower median; the aggregate keeps one counter per distinct read count
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY read_account)").alias("_m"),
        F.count_distinct(F.when(F.col("label") == "付费", F.col("article_link"))).alias("paid"),
    )
    return g.select(
        "doctor_id", "articles", "reads", F.col("_m").cast("bigint").alias("median_reads"), "paid",
        (F.col("paid") / F.col("articles")).alias("paid_share"),
    )


def votes_by_month(votes: DataFrame) -> DataFrame:
    """Monthly vote counts and reply totals per doctor and category."""
    v = votes.where(F.col("vote_time").isNotNull())
    return v.groupBy("doctor_id", F.trunc("vote_time", "month").alias("month"), "category").agg(
        F.count(F.lit(1)).alias("votes"), F.coalesce(F.sum("reply_no"), F.lit(0)).cast("bigint").alias("replies")
    )


def gifts_by_month(gifts: DataFrame, doctor_list: DataFrame) -> DataFrame:
    """Gifts per month across the directory, counting each repeated listing once."""
    listed = doctor_list.where(F.col("doctor_id").isNotNull()).groupBy("doctor_id").agg(F.count(F.lit(1)).alias("_r"))
    per = gifts.where(F.col("gift_time").isNotNull()).groupBy("doctor_id", "gift_time").agg(F.count(F.lit(1)).alias("_n"))
    per = per.join(listed, "doctor_id").withColumn("_g", (F.col("_n") / F.col("_r")).cast("bigint"))
    return per.groupBy(F.trunc("gift_time", "month").alias("month")).agg(
        F.sum("_g").cast("bigint").alias("gifts"), F.count_distinct("doctor_id").alias("doctors")
    )


def title_grade_matrix(affiliations: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Distinct doctors per (job title, hospital grade), nulls as their own groups."""
    aff = affiliations.where(F.col("doctor_id").isNotNull()).select("doctor_id", "doc_title", "hosp_id").distinct()
    grades = hospitals.select("hosp_id", "hosp_level")
    return aff.join(grades, "hosp_id", "left").groupBy("doc_title", "hosp_level").agg(
        F.count_distinct("doctor_id").alias("doctors"))


def hospital_ranking(hospitals: DataFrame) -> DataFrame:
    """Dense rank of satisfaction within each grade, and the share of good reviews.

    Only the distinct satisfaction values of a grade are ranked, so a grade with very many
    hospitals does not end up in one task.
    """
    h = hospitals.where(F.col("pa_satisfaction").isNotNull())
    w = Window.partitionBy("hosp_level").orderBy(F.col("pa_satisfaction").desc())
    ranks = h.select("hosp_level", "pa_satisfaction").distinct().select(
        F.col("hosp_level").alias("_level"), F.col("pa_satisfaction").alias("_value"),
        F.row_number().over(w).alias("rank"))
    total = F.col("hosp_good") + F.col("hosp_bad")
    same = F.col("hosp_level").eqNullSafe(F.col("_level")) & (F.col("pa_satisfaction") == F.col("_value"))
    return h.join(ranks, same).select(
        "hosp_id", "hosp_level", "pa_satisfaction", "rank",
        F.when(total != 0, F.col("hosp_good") / total).alias("good_share"),
    )


def field_fill_rates(info: DataFrame, profile: DataFrame) -> DataFrame:
    """Per page type, crawl day and field: the share of pages that yield it, and the share on the day before.

    An empty text counts as missing, a zero as found.  The day before is the latest earlier
    one with pages of that type.
    """
    def shares(rows: DataFrame, page: str) -> DataFrame:
        fields = [f for f in rows.schema if f.name not in ("time", "crawl_date", "doc_homepage")]
        found = lambda f: F.length(f.name) > 0 if f.dataType.typeName() == "string" else F.col(f.name).isNotNull()
        per_day = rows.groupBy("crawl_date").agg(
            F.count(F.lit(1)).alias("pages"), *[F.count_if(found(f)).alias(f.name) for f in fields])
        return per_day.unpivot(["crawl_date", "pages"], [f.name for f in fields], "field", "filled").withColumn(
            "page", F.lit(page))

    out = shares(info, "info").unionByName(shares(profile, "site")).withColumn("share", F.col("filled") / F.col("pages"))
    before = F.lag("share").over(Window.partitionBy("page", "field").orderBy("crawl_date"))
    return out.select("page", "crawl_date", "field", "pages", "filled", "share", before.alias("previous_share"))


def harvest_completeness(summary: DataFrame, info: DataFrame, profile: DataFrame) -> DataFrame:
    """Per doctor: articles, votes and gifts that the personal site claims, and how many were collected.

    ``summary`` holds the doctors' collected totals, ``info`` the daily info rows with their
    ``info_url``.  The claims are those of the latest day on which the doctor's info page names
    a site that was also read that day; doctors without such a day give no rows.
    """
    claims = {"articles": "article", "votes": "patient_vote", "gifts": "gift_num"}
    sites = profile.select(F.col("doc_homepage").alias("homepage"), "crawl_date", *claims.values())
    latest = info.select("info_url", "homepage", "crawl_date").join(sites, ["homepage", "crawl_date"]).groupBy(
        "info_url").agg(F.max(F.struct("crawl_date", "homepage", *claims.values())).alias("site"))
    doctors = summary.select("doctor_id", *claims, info_url("doctor_id").alias("info_url")).join(latest, "info_url")
    items = F.array(*[F.struct(F.lit(item).alias("item"), F.col(f"site.{claim}").cast("bigint").alias("claimed"),
                               F.col(item).alias("collected")) for item, claim in claims.items()])
    return doctors.select("doctor_id", "site.homepage", "site.crawl_date", F.explode(items).alias("_i")).select(
        "doctor_id", "_i.item", "homepage", "crawl_date", "_i.claimed", "_i.collected",
        (F.col("_i.claimed") - F.col("_i.collected")).alias("missing"))


def _differs(a, b):
    return ~F.equal_null(a, b)


def counter_reconcile(info: DataFrame, profile: DataFrame) -> DataFrame:
    """Doctor-days where the info page and the personal site disagree on letters or gifts."""
    i = info.where(F.col("homepage").isNotNull()).select(
        "homepage", "crawl_date", F.col("tl_num").alias("info_tl_num"), F.col("gift_num").alias("info_gift_num"))
    p = profile.select(F.col("doc_homepage").alias("homepage"), "crawl_date",
                       F.col("tl_num").alias("site_tl_num"), F.col("gift_num").alias("site_gift_num"))
    j = i.join(p, ["homepage", "crawl_date"])
    return j.where(_differs(F.col("info_tl_num"), F.col("site_tl_num")) | _differs(F.col("info_gift_num"), F.col("site_gift_num"))).select(
        "homepage", "crawl_date", "info_tl_num", "site_tl_num", "info_gift_num", "site_gift_num")


def daily_counter_deltas(profile: DataFrame) -> DataFrame:
    """Day-over-day change of each site's visit, patient, letter and gift counters."""
    w = Window.partitionBy("doc_homepage").orderBy("crawl_date")
    cols = {"visit_total": "d_visit", "total_patient": "d_patient", "tl_num": "d_tl", "gift_num": "d_gift"}
    p = profile.select("doc_homepage", "crawl_date", *cols)
    out = p.select(
        "doc_homepage", "crawl_date", F.lag("crawl_date").over(w).alias("prev_date"),
        *[(F.col(c) - F.lag(c).over(w)).alias(d) for c, d in cols.items()],
    )
    return out.where(F.col("prev_date").isNotNull())


def doctor_growth(info: DataFrame) -> DataFrame:
    """Growth of each doctor's info-page visit total from its first to its last crawl day."""
    d = info.where(F.col("info_visit_total").isNotNull() & F.col("homepage").isNotNull())
    per_day = d.groupBy("homepage", "crawl_date").agg(F.max_by("info_visit_total", "time").alias("v"))
    g = per_day.groupBy("homepage").agg(
        F.min("crawl_date").alias("first_date"), F.max("crawl_date").alias("last_date"),
        F.count(F.lit(1)).alias("days"),
        F.min_by("v", "crawl_date").alias("first_visits"), F.max_by("v", "crawl_date").alias("last_visits"),
    )
    return g.withColumn("growth", F.col("last_visits") - F.col("first_visits"))


def stale_profiles(profile: DataFrame, n: int = 3) -> DataFrame:
    """Personal sites whose doctor was last online more than n days before the crawl day."""
    text = relative_date(F.col("ol_time"), F.col("crawl_date"))
    last = F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
    p = profile.select("doc_homepage", "crawl_date", last.alias("last_online"))
    p = p.withColumn("days_offline", F.datediff("crawl_date", "last_online").cast("int"))
    return p.where(F.col("days_offline") > n)


def doctor_latest(profile: DataFrame) -> DataFrame:
    """The most recent daily profile row per site, with the number of days it was seen."""
    keep = ["crawl_date", "doc_name", "doc_hosp", "attribution", "visit_total", "article", "total_patient", "open_time"]
    g = profile.groupBy("doc_homepage").agg(
        F.max_by(F.struct(*keep), F.struct("crawl_date", "time")).alias("_l"),
        F.count_distinct("crawl_date").alias("seen_days"),
    )
    return g.select("doc_homepage", *[F.col(f"_l.{c}").alias(c) for c in keep], "seen_days")


def service_flags_share(profile: DataFrame) -> DataFrame:
    """Per crawl day: sites, and how many (and what share) offer each online service."""
    flags = {"consult": "online_consult", "family": "personal_dc", "booking": "oder", "team": "doc_team"}
    g = profile.groupBy("crawl_date").agg(
        F.count(F.lit(1)).alias("sites"), *[F.count_if(usable_key(c)).alias(k) for k, c in flags.items()])
    return g.select("crawl_date", "sites", *flags, *[(F.col(k) / F.col("sites")).alias(f"share_{k}") for k in flags])


def profile_changes(profile: DataFrame) -> DataFrame:
    """Day-to-day changes of a site's services, team or affiliation text, one row per field."""
    w = Window.partitionBy("doc_homepage").orderBy("crawl_date")
    p = profile.select("doc_homepage", "crawl_date", *SERVICE_FIELDS, F.lag("crawl_date").over(w).alias("_prev"),
                       *[F.lag(c).over(w).alias(f"_old_{c}") for c in SERVICE_FIELDS])
    p = p.where(F.col("_prev").isNotNull())
    stacked = p.select("doc_homepage", "crawl_date", F.explode(F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(f"_old_{c}").alias("old_value"), F.col(c).alias("new_value"))
        for c in SERVICE_FIELDS])).alias("_c"))
    return stacked.select("doc_homepage", "crawl_date", "_c.*").where(_differs(F.col("old_value"), F.col("new_value")))


def stage_coverage(daily_list: DataFrame, captures: DataFrame, info: DataFrame, profile: DataFrame) -> DataFrame:
    """Per crawl day: seeds, stage-1 rows, rows with a site link, and stage-2 rows."""
    seeds = daily_list.where(usable_key("homepage")).agg(F.count_distinct("homepage").alias("seeds"))
    days = captures.select("crawl_date").distinct()
    i = info.groupBy("crawl_date").agg(F.count(F.lit(1)).alias("info_rows"), F.count_if(usable_key("homepage")).alias("with_site"))
    p = profile.groupBy("crawl_date").agg(F.count(F.lit(1)).alias("profiles"))
    out = days.crossJoin(F.broadcast(seeds)).join(i, "crawl_date", "left").join(p, "crawl_date", "left")
    return out.select("crawl_date", "seeds", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("info_rows", "with_site", "profiles")])


def top_voted_doctors(votes: DataFrame, affiliations: DataFrame, k: int = 50) -> DataFrame:
    """The k doctors with the most votes (ties all kept), with their hospital."""
    per = votes.groupBy("doctor_id").agg(F.count(F.lit(1)).alias("votes"))
    hosp = affiliations.where(F.col("doctor_id").isNotNull()).groupBy("doctor_id").agg(F.max("hosp_id").alias("hosp_id"))
    return rank_top(per, "votes", k).join(hosp, "doctor_id", "left").select("rank", "doctor_id", "votes", "hosp_id")


def approx_read_quantiles(articles: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 99th percentile of article read counts (rank error << 1%)."""
    per = articles.where(F.col("read_account").isNotNull()).groupBy("doctor_id", "article_link").agg(
        F.max("read_account").alias("r"))
    q = F.percentile_approx("r", [0.25, 0.5, 0.75, 0.99], accuracy)
    return per.agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "n", *[F.col("_q")[i].cast("bigint").alias(name) for i, name in enumerate(["q25", "q50", "q75", "q99"])])


def daily_info_upsert(history: DataFrame | None, day_rows: DataFrame) -> DataFrame:
    """Merge one day's info rows into a history keyed by (homepage, crawl_date).

    Among several new rows for one key the latest ``time`` wins (then the greatest
    ``info_visit_total``, then ``doc_name``); an incoming key replaces the stored one.
    """
    cols = ["homepage", "crawl_date", "doc_name", "doc_hosp", "see_ex_count", "tl_num", "gift_num", "hot",
            "total_patient", "patient_tw", "info_visit_total", "time"]
    new = day_rows.where(F.col("homepage").isNotNull()).groupBy("homepage", "crawl_date").agg(
        F.max_by(F.struct(*cols[2:]), F.struct("time", "info_visit_total", "doc_name")).alias("_w"))
    new = new.select("homepage", "crawl_date", "_w.*")
    if history is None:
        return new.select(*cols)
    kept = history.join(new.select("homepage", "crawl_date"), ["homepage", "crawl_date"], "left_anti")
    return kept.select(*cols).unionByName(new.select(*cols))


def article_activity_by_month(articles: DataFrame) -> DataFrame:
    """Per doctor and month of publication: articles, their reads and how many are paid.

    Articles are counted once per link (a link seen on several listings counts once, with
    its largest read count).
    """
    per = articles.where(F.col("article_link").isNotNull() & F.col("article_time").isNotNull()
                         & F.col("doctor_id").isNotNull()).groupBy("doctor_id", "article_link").agg(
        F.min("article_time").alias("t"), F.max("read_account").alias("r"),
        F.max((F.col("label") == "付费").cast("int")).alias("p"))
    return per.groupBy("doctor_id", F.trunc("t", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("articles"), F.sum("r").cast("bigint").alias("reads"),
        F.coalesce(F.sum("p"), F.lit(0)).cast("bigint").alias("paid"))


def vote_effect_by_category(votes: DataFrame, affiliations: DataFrame) -> DataFrame:
    """Per hospital and vote category: votes, rated votes and the share rating the effect
    satisfied.  Votes are counted per doctor first, so a very active doctor adds one row
    per category to the join."""
    per_doctor = votes.groupBy("doctor_id", "category").agg(
        F.count(F.lit(1)).alias("votes"),
        F.count_if(usable_key("effect") & (F.col("effect") != "还不知道")).alias("rated"),
        F.count_if(F.col("effect").isin("满意", "很满意")).alias("satisfied"),
    )
    pairs = affiliations.where(F.col("hosp_id").isNotNull()).select("doctor_id", "hosp_id").distinct()
    g = per_doctor.join(pairs, "doctor_id").groupBy("hosp_id", "category").agg(
        F.sum("votes").cast("bigint").alias("votes"), F.sum("rated").cast("bigint").alias("rated"),
        F.sum("satisfied").cast("bigint").alias("satisfied"))
    return g.withColumn("share", F.when(F.col("rated") > 0, F.col("satisfied") / F.col("rated")))


def site_counter_drops(profile: DataFrame) -> DataFrame:
    """Personal-site counters that fell since the site's previous crawl day, one row per
    site, day and falling counter (visits, patients, letters, gifts)."""
    deltas = daily_counter_deltas(profile)
    names = {"d_visit": "visit_total", "d_patient": "total_patient", "d_tl": "tl_num", "d_gift": "gift_num"}
    stacked = deltas.select("doc_homepage", "crawl_date", "prev_date", F.explode(F.array(*[
        F.struct(F.lit(counter).alias("counter"), F.col(d).alias("delta")) for d, counter in names.items()
    ])).alias("_c"))
    return stacked.select("doc_homepage", "crawl_date", "prev_date", "_c.counter", "_c.delta").where(
        F.col("delta") < 0)


def doctor_hospital_moves(info: DataFrame) -> DataFrame:
    """Info-page rows whose hospital differs from the same personal site's previous crawl day.

    Per (homepage, crawl_date) the latest row counts.  Only a change between two named
    hospitals is a move; a day where the hospital is missing is skipped, so the next named
    hospital is compared with the last named one.
    """
    per_day = info.where(F.col("homepage").isNotNull() & usable_key("doc_hosp")).groupBy("homepage", "crawl_date").agg(
        F.max_by("doc_hosp", F.struct("time", "doc_hosp")).alias("hosp"))
    w = Window.partitionBy("homepage").orderBy("crawl_date")
    p = per_day.select("homepage", "crawl_date", "hosp", F.lag("crawl_date").over(w).alias("prev_date"),
                       F.lag("hosp").over(w).alias("old_hosp"))
    return p.where(F.col("prev_date").isNotNull() & (F.col("hosp") != F.col("old_hosp"))).select(
        "homepage", "crawl_date", "prev_date", "old_hosp", F.col("hosp").alias("new_hosp"))


def reply_rate_by_doctor(votes: DataFrame) -> DataFrame:
    """Per doctor: votes, votes with at least one reply, their share and the replies in all."""
    g = votes.where(F.col("doctor_id").isNotNull()).groupBy("doctor_id").agg(
        F.count(F.lit(1)).alias("votes"), F.count_if(F.col("reply_no") > 0).alias("replied"),
        F.coalesce(F.sum("reply_no"), F.lit(0)).cast("bigint").alias("replies"))
    return g.select("doctor_id", "votes", "replied", (F.col("replied") / F.col("votes")).alias("reply_share"), "replies")
