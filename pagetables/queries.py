"""Ready-to-run queries: each takes a SparkSession and a folder of input parquet tables
(``doctor_list``, ``daily_list``, ``hospital_list``, ``captures``) and returns a DataFrame.

Queries that write tables put them in a fresh folder below the session's
``spark.checkpoint.dir`` (see :func:`pagetables.session.scratch_dir`).
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from pagetables.operators import attempts, charsets, rows as row_ops
from pagetables.operators.keyvalue import kv_pairs
from pagetables.plans import affiliations as aff_job
from pagetables.plans import articles as art_job
from pagetables.plans import crawl, daily, doctor_days, history, pages, reports, runs, sharded, statistics
from pagetables.plans import votes as vote_job
from pagetables.session import scratch_dir
from pagetables.sources import captures as cap_src
from pagetables.sources.tables import captures, daily_list, doctor_list, hospital_list
from pagetables.streaming import captures_stream

# Default parameters of the parameterised queries.
SHARDS = 3
SHARD = 2
ROW_FROM, ROW_TO = 5, 20
TOP_ARTICLES = 100
TOP_DOCTORS = 50
STALE_DAYS = 3
# What a personal site's history keeps; its counters change every day.
PROFILE_ATTRIBUTES = ("doc_name", "doc_hosp", "attribution", "online_consult", "personal_dc", "oder", "doc_group", "doc_team")


def _first_daily_day(spark: SparkSession, folder: str):
    """The first crawl day of the daily stage (one scalar)."""
    c = cap_src.with_kind(captures(spark, folder).select("url", "crawl_date")).where(F.col("kind") == "info")
    return c.agg(F.min("crawl_date")).first()[0]


# -- captures ---------------------------------------------------------------------------
def decoded_captures(spark, folder):
    """Every stored body as text, decoded by its declared charset (GBK, else UTF-8)."""
    return cap_src.decode_captures(captures(spark, folder))


def json_list_payloads(spark, folder):
    """Article and vote list bodies parsed as JSON: corrupt flag, page count and item count."""
    return cap_src.json_payloads(captures(spark, folder))


def first_valid_attempts(spark, folder):
    """Per URL and crawl day, the earliest usable attempt within the kind's budget."""
    return attempts.first_valid_attempt(captures(spark, folder))


def failed_request_groups(spark, folder):
    """URLs captured on a day that never gave a usable response within the budget."""
    return attempts.failed_requests(captures(spark, folder))


def crawl_run_report(spark, folder):
    """Requests, successes, failures, rows and fetch span per crawl day and response kind."""
    return crawl.run_report(captures(spark, folder))


def attempts_histogram(spark, folder):
    """How many requests needed each number of attempts, per response kind."""
    return crawl.retry_histogram(captures(spark, folder))


def late_capture_counts(spark, folder):
    """Captures that arrived after their crawl day, per day and kind, with the worst delay."""
    return crawl.late_captures(captures(spark, folder))


def repeated_captures(spark, folder):
    """Capture keys stored more than once, with their copy counts."""
    return crawl.duplicate_captures(captures(spark, folder))


def undecodable_captures(spark, folder):
    """Captures whose body does not decode cleanly under its charset."""
    return crawl.charset_check(captures(spark, folder))


def readable_captures(spark, folder):
    """Every stored body as text, decoded by the charset its bytes show, whatever was declared."""
    stored = captures(spark, folder).where(F.col("body").isNotNull()).dropDuplicates(["url", "attempt", "crawl_date"])
    found = charsets.recover_charsets(stored.withColumnRenamed("charset", "declared"))
    return found.select("url", "attempt", "crawl_date", "declared", "charset", cap_src.decode_body().alias("text"))


def body_size_quantiles(spark, folder):
    """Approximate median and 95th percentile of body size per response kind."""
    return crawl.approx_body_size_quantiles(captures(spark, folder))


def distinct_sites_per_day(spark, folder):
    """Approximate distinct info pages and personal sites captured per crawl day."""
    return crawl.approx_distinct_sites(captures(spark, folder))


def implied_page_requests(spark, folder):
    """The page requests each captured first page of a paged endpoint implies."""
    return crawl.expand_pages(captures(spark, folder))


def page_links(spark, folder):
    """Every link target of every chosen HTML page, in document order."""
    return crawl.extract_links(captures(spark, folder))


def statistics_lines(spark, folder):
    """Every label and value of the personal-site statistics lists, as a long table."""
    return crawl.kv_lines(captures(spark, folder))


# -- seed lists -------------------------------------------------------------------------
def doctor_list_distinct(spark, folder):
    """The doctor list without whole-row repeats, each with its first position."""
    return row_ops.distinct_rows(doctor_list(spark, folder), ["name", "url", "doctor_id"])


def hospital_ids(spark, folder):
    """Distinct hospital ids of the hospital list (null and '' included) with their counts."""
    return row_ops.distinct_keys(hospital_list(spark, folder), "hosp_id")


def daily_list_keep_last(spark, folder):
    """One row per daily homepage URL, the last in list order; null and '' dropped."""
    return row_ops.dedup_keep_last(daily_list(spark, folder), "homepage")


def doctor_list_required(spark, folder):
    """Doctor list rows with a doctor id and a non-empty URL."""
    return row_ops.filter_required(doctor_list(spark, folder), not_null=["doctor_id"], non_empty=["url"])


def seed_coverage(spark, folder):
    """Raw row count and distinct usable keys of each seed list."""
    return row_ops.coverage_counts({
        "doctor_list": (doctor_list(spark, folder), "doctor_id"),
        "daily_list": (daily_list(spark, folder), "homepage"),
        "hospital_list": (hospital_list(spark, folder), "hosp_id"),
    })


def seed_union(spark, folder):
    """The three seed lists united by column name."""
    return row_ops.union_fill({
        "doctor_list": doctor_list(spark, folder),
        "daily_list": daily_list(spark, folder),
        "hospital_list": hospital_list(spark, folder),
    }).select("list", "seq", "name", "url", "doctor_id", "homepage", "hosp_id")


# -- batch jobs -------------------------------------------------------------------------
def article_table(spark, folder):
    """The articles job: each listed doctor's articles with normalised date and read count."""
    return art_job.articles(doctor_list(spark, folder), captures(spark, folder)).rows


def vote_table_with_period(spark, folder):
    """The votes job with the period kept (0 recent, 1 older than two years)."""
    return vote_job.votes_with_period(doctor_list(spark, folder), captures(spark, folder)).rows


def vote_table(spark, folder):
    """The votes job: each listed doctor's patient votes over both periods."""
    return vote_job.votes(doctor_list(spark, folder), captures(spark, folder)).rows


def affiliation_table(spark, folder):
    """The affiliations job: each seed row's job title and hospital id."""
    return aff_job.affiliations(doctor_list(spark, folder), captures(spark, folder)).rows


def affiliation_rows_in_range(spark, folder):
    """Positions ROW_FROM..ROW_TO, computed as two appended halves."""
    out = scratch_dir(spark, "affiliations_range")
    mid = (ROW_FROM + ROW_TO) // 2
    for a, b in ((ROW_FROM, mid), (mid + 1, ROW_TO)):
        part = aff_job.affiliations_range(doctor_list(spark, folder), captures(spark, folder), a, b).rows
        part.write.mode("append").parquet(out)
    return spark.read.parquet(out)


def vote_key_map(spark, folder):
    """Vote-list identifiers found through each doctor's profile and vote index."""
    return vote_job.vote_keys(doctor_list(spark, folder), captures(spark, folder))


def article_stub_doctors(spark, folder):
    """Doctors listed for articles with a failed or zero page count."""
    return art_job.article_stubs(doctor_list(spark, folder), captures(spark, folder))


def hospitals_of_affiliations(spark, folder):
    """The hospitals job over the hospital ids the affiliations job finds."""
    return runs.hospitals_from_affiliations(doctor_list(spark, folder), captures(spark, folder))


def directory_tables(spark, folder):
    """The batch build: five tables written under a fresh folder, with their row counts."""
    return runs.directory_build(spark, doctor_list(spark, folder), captures(spark, folder), scratch_dir(spark, "directory"))


# -- daily jobs -------------------------------------------------------------------------
def _both_daily_stages(spark, folder, links_only=False):
    """(Stage one's rows with their info URL, stage two's rows).  The first are stored, so that both come from one reading of the info pages."""
    path = f"{scratch_dir(spark, 'daily-stages')}/info"
    caps = captures(spark, folder)
    daily.info_rows(daily_list(spark, folder), caps, links_only).write.parquet(path)
    info = spark.read.parquet(path)
    return info, daily.profile_rows(daily.profile_inputs(info), caps)


def daily_info_table(spark, folder):
    """Daily stage one: counters and personal-site link per info page and crawl day."""
    return daily.daily_info(daily_list(spark, folder), captures(spark, folder))


def daily_profile_table(spark, folder):
    """Daily stage two: counters and services per personal site found by stage one."""
    return daily.daily_profile(daily_list(spark, folder), captures(spark, folder))


def daily_reject_table(spark, folder):
    """Daily requests of either stage that gave no row, with the reason."""
    info, _ = _both_daily_stages(spark, folder, links_only=True)
    return daily.daily_rejects(daily_list(spark, folder), captures(spark, folder), info)


def daily_run_report(spark, folder):
    """One crawl day run end to end (stored, exported), reported per stage."""
    day = _first_daily_day(spark, folder)
    return runs.daily_run(spark, daily_list(spark, folder), captures(spark, folder), day, scratch_dir(spark, "daily_run"))


def daily_info_one_shard(spark, folder):
    """Stage one for shard SHARD of SHARDS of the first daily crawl day, written as CSV."""
    day = _first_daily_day(spark, folder)
    return runs.daily_info_shard(spark, daily_list(spark, folder), captures(spark, folder), SHARDS, SHARD, day,
                                 scratch_dir(spark, "daily_info_shard"))


def daily_run_by_workers(spark, folder):
    """The latest crawl day run by SHARDS workers into one folder, with what each of them wrote."""
    caps = captures(spark, folder)
    day = caps.agg(F.max("crawl_date")).first()[0]
    return sharded.daily_sharded_run(spark, daily_list(spark, folder), caps, day, scratch_dir(spark, "daily_sharded_run"), SHARDS)


def statistics_by_label(spark, folder):
    """Every personal site's daily statistics, stored day by day with one column for each label found."""
    root = scratch_dir(spark, "site_statistics")
    crawl.statistics_blocks(captures(spark, folder)).select("url", "crawl_date", kv_pairs("block").alias("pairs")).write.partitionBy(
        "crawl_date").parquet(f"{root}/pairs")
    pairs = spark.read.parquet(f"{root}/pairs")
    for (day,) in pairs.select("crawl_date").distinct().orderBy("crawl_date").collect():
        statistics.store_day(pairs.where(F.col("crawl_date") == F.lit(day)), f"{root}/table", day)
    return statistics.by_label(statistics.read_statistics(spark, f"{root}/table"))


def daily_info_history(spark, folder):
    """Every crawl day's info rows merged into a stored history, then the first day again."""
    return runs.daily_info_upsert_run(spark, daily_list(spark, folder), captures(spark, folder),
                                      scratch_dir(spark, "daily_info_upsert"))


def info_profile_disagreements(spark, folder):
    """Doctor-days where info page and personal site disagree on letters or gifts."""
    return reports.counter_reconcile(*_both_daily_stages(spark, folder))


def profile_counter_deltas(spark, folder):
    """Day-over-day change of each personal site's counters."""
    return reports.daily_counter_deltas(daily_profile_table(spark, folder))


def info_visit_growth(spark, folder):
    """Growth of each site's info-page visit total from its first to its last crawl day."""
    return reports.doctor_growth(daily_info_table(spark, folder))


def offline_profiles(spark, folder):
    """Personal sites whose doctor was last online more than STALE_DAYS days before."""
    return reports.stale_profiles(daily_profile_table(spark, folder), STALE_DAYS)


def latest_profiles(spark, folder):
    """The most recent daily profile row of each personal site."""
    return reports.doctor_latest(daily_profile_table(spark, folder))


def service_share_by_day(spark, folder):
    """Share of personal sites offering each online service, per crawl day."""
    return reports.service_flags_share(daily_profile_table(spark, folder))


def profile_field_changes(spark, folder):
    """Day-to-day changes of a site's services, team or affiliation text."""
    return reports.profile_changes(daily_profile_table(spark, folder))


def daily_stage_coverage(spark, folder):
    """Seeds, stage-one rows, rows with a site link and stage-two rows per crawl day."""
    return reports.stage_coverage(daily_list(spark, folder), captures(spark, folder), *_both_daily_stages(spark, folder))


def hospital_vote_satisfaction(spark, folder):
    """Share of votes rating the effect satisfied, per hospital."""
    dl, cap = doctor_list(spark, folder), captures(spark, folder)
    return reports.vote_satisfaction_by_hospital(vote_job.votes(dl, cap).rows, aff_job.affiliations(dl, cap).rows)


def most_read_articles(spark, folder):
    """The TOP_ARTICLES most-read articles, ties included."""
    return reports.top_articles(article_table(spark, folder), TOP_ARTICLES)


def doctor_article_reads(spark, folder):
    """Per doctor: articles, total and median reads, paid articles and their share."""
    return reports.article_reads_by_doctor(article_table(spark, folder))


def monthly_votes(spark, folder):
    """Votes and replies per doctor, month and vote category."""
    return reports.votes_by_month(vote_table(spark, folder))


def most_voted_doctors(spark, folder):
    """The TOP_DOCTORS doctors with the most votes, ties included, with their hospital."""
    dl, cap = doctor_list(spark, folder), captures(spark, folder)
    return reports.top_voted_doctors(vote_job.votes(dl, cap).rows, aff_job.affiliations(dl, cap).rows, TOP_DOCTORS)


def read_count_quantiles(spark, folder):
    """Approximate quartiles and 99th percentile of article read counts."""
    return reports.approx_read_quantiles(article_table(spark, folder))


def monthly_article_activity(spark, folder):
    """Articles, reads and paid articles per doctor and month of publication."""
    return reports.article_activity_by_month(article_table(spark, folder))


def hospital_category_satisfaction(spark, folder):
    """Vote ratings per hospital and vote category."""
    dl, cap = doctor_list(spark, folder), captures(spark, folder)
    return reports.vote_effect_by_category(vote_job.votes(dl, cap).rows, aff_job.affiliations(dl, cap).rows)


def falling_site_counters(spark, folder):
    """Personal-site counters that fell since the previous crawl day."""
    return reports.site_counter_drops(daily_profile_table(spark, folder))


def hospital_moves(spark, folder):
    """Personal sites whose info page names a new hospital."""
    return reports.doctor_hospital_moves(daily_info_table(spark, folder))


def vote_reply_rates(spark, folder):
    """Per doctor: votes, votes with replies, their share and all replies."""
    return reports.reply_rate_by_doctor(vote_table(spark, folder))


def doctor_day_table(spark, folder):
    """Each listed info page on every crawl day, with its site's counters and the doctor's id; stored, then read back."""
    root = scratch_dir(spark, "doctor-days")
    doctor_days.doctor_day_panel(daily_list(spark, folder), captures(spark, folder), *_both_daily_stages(spark, folder),
                                 affiliation_table(spark, folder)).write.parquet(f"{root}/panel")
    return spark.read.parquet(f"{root}/panel")


def daily_field_fill_rates(spark, folder):
    """Share of daily pages that yield each field, beside the share on the crawl day before."""
    info, profiles = _both_daily_stages(spark, folder)
    return reports.field_fill_rates(info.select(*daily.INFO_COLUMNS), profiles)


# -- streaming --------------------------------------------------------------------------
def _stream_dirs(spark, name):
    root = scratch_dir(spark, name)
    return f"{root}/table", f"{root}/checkpoint"


def _capture_files(folder):
    """The captures table for a stream, be it one file or a folder of part files.

    A stream takes a single file only as the match of a pattern.
    """
    return f"{folder}/captures.parque[t]"


def streamed_daily_info(spark, folder):
    """Run the streaming info stage over the captures table, then restart it once."""
    sink, ckpt = _stream_dirs(spark, "incremental_extract")
    dl = daily_list(spark, folder)
    for _ in range(2):
        out = captures_stream.incremental_extract(spark, _capture_files(folder), dl, sink, ckpt)
    return out


def streamed_capture_store(spark, folder):
    """Captures ingested as a stream, each stored once; run twice to show a restart."""
    sink, ckpt = _stream_dirs(spark, "capture_stream_dedup")
    for _ in range(2):
        out = captures_stream.capture_stream_dedup(spark, _capture_files(folder), sink, ckpt)
    return out


def streamed_first_valid(spark, folder):
    """The first usable attempt per URL and day, kept up to date from the capture stream."""
    sink, ckpt = _stream_dirs(spark, "stream_first_valid")
    return captures_stream.stream_first_valid(spark, _capture_files(folder), sink, ckpt)


def streamed_run_report(spark, folder):
    """Running capture, error and fetch-span counts per day and kind from the stream."""
    sink, ckpt = _stream_dirs(spark, "stream_run_report")
    return captures_stream.stream_run_report(spark, _capture_files(folder), sink, ckpt)


def streamed_hourly_fetches(spark, folder):
    """Hourly capture counts by fetch time from the stream, with a watermark."""
    sink, ckpt = _stream_dirs(spark, "windowed_fetch_counts")
    return captures_stream.windowed_fetch_counts(spark, _capture_files(folder), sink, ckpt)


def requests_to_fetch(spark, folder):
    """What the downloader should fetch next, first tries and retries, kept up to date from the capture stream."""
    sink, ckpt = _stream_dirs(spark, "fetch_queue")
    return captures_stream.fetch_queue(spark, _capture_files(folder), doctor_list(spark, folder), hospital_list(spark, folder),
                                       sink, ckpt)


# -- page-level steps -------------------------------------------------------------------
def info_fields_raw(spark, folder):
    """Raw text of each info-page field on every chosen info page."""
    return pages.info_page_fields(captures(spark, folder))


def hospital_grade_labels(spark, folder):
    """Grade labels of every chosen hospital page."""
    return pages.hospital_labels(captures(spark, folder))


def site_fields_by_class(spark, folder):
    """Class-selected fields of every chosen personal site."""
    return pages.site_class_fields(captures(spark, folder))


def site_statistics_wide(spark, folder):
    """Each chosen personal site's statistics, one text column per known label."""
    return pages.site_statistics(captures(spark, folder))


def article_list_items(spark, folder):
    """One row per article item of every chosen article list page."""
    return pages.article_items(captures(spark, folder))


def article_pages_with_markup(spark, folder):
    """Article list pages whose content holds markup."""
    return pages.article_pages_with_items(captures(spark, folder))


def vote_list_items(spark, folder):
    """One row per vote item of every chosen vote list page."""
    return pages.vote_items(captures(spark, folder))


def profile_requests(spark, folder):
    """Each profile request of the doctor list with its chosen attempt and status."""
    return pages.resolve_profiles(doctor_list(spark, folder), captures(spark, folder))


def vote_first_pages(spark, folder):
    """First vote-list page request per doctor with vote keys and period."""
    return pages.vote_period_requests(doctor_list(spark, folder), captures(spark, folder))


# -- links --------------------------------------------------------------------------------
def reachable_from_seeds(spark, folder):
    """Captured pages reachable from the seed lists, with their link distance."""
    from pagetables.plans.graph import reachable_pages
    return reachable_pages(doctor_list(spark, folder), daily_list(spark, folder), captures(spark, folder))


# -- DuckDB statements -----------------------------------------------------------------
# DuckDB statements that say what some of the queries above return, over the input tables
# registered as views under their names.  The tests compare each query with its statement;
# they share no code with the Spark plans.

# Response kind of a captured URL, as SQL.
KIND_SQL = r"""CASE
  WHEN contains(url, '/loadmorearticle?') THEN 'article_page'
  WHEN contains(url, '/ajaxshowlist?') THEN 'vote_page'
  WHEN contains(url, '/ajaxgetpresentlist.htm') THEN 'gift_page'
  WHEN contains(url, '/jingyan/') THEN 'vote_index'
  WHEN regexp_matches(url, '^https?://[^/]+/touch/doctor/[^/?]+\.htm$') THEN 'profile'
  WHEN contains(url, '/hospital/') THEN 'hospital'
  WHEN regexp_matches(url, '^https?://www\.yiyuan\.test/doctor/') THEN 'info'
  WHEN regexp_matches(url, '^https?://[^/.]+\.yiyuan\.test/?$')
       AND NOT regexp_matches(url, '^https?://(www|m)\.') THEN 'site'
END"""

# UTC calendar date of a timestamp, whether it loads with a time zone or without one
# (from epoch microseconds, so the session's time zone plays no part).
def _utc_date(ts: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor(epoch_us({ts}) / 86400000000) AS INTEGER))"


# Captures with kind, attempt budget and the generic usability test.
USABLE_CAPTURES_SQL = f"""
WITH k AS (SELECT *, {KIND_SQL} AS kind, try(decode(body)) AS utf8 FROM captures)
SELECT url, attempt, crawl_date, fetched_at, charset, body, error, kind,
  CASE WHEN kind IN ('info', 'site') THEN 9 WHEN kind = 'gift_page' THEN 11 ELSE 12 END AS budget,
  coalesce(body IS NOT NULL AND octet_length(body) > 0
    AND (kind IS NULL OR kind NOT IN ('article_page', 'vote_page')
         OR (json_valid(utf8) AND starts_with(ltrim(utf8), '{{'))), false) AS usable
FROM k"""

FIRST_VALID_ATTEMPT_SQL = f"""
WITH u AS ({USABLE_CAPTURES_SQL}),
best AS (SELECT url, crawl_date, min(attempt) AS attempt FROM u
         WHERE usable AND attempt <= budget GROUP BY url, crawl_date),
tries AS (SELECT b.url, b.crawl_date, count(DISTINCT u.attempt) AS tries
          FROM best b JOIN u ON u.url = b.url AND u.crawl_date = b.crawl_date AND u.attempt <= b.attempt
          GROUP BY b.url, b.crawl_date)
SELECT DISTINCT b.url, b.crawl_date, b.attempt, u.fetched_at, u.charset, t.tries
FROM best b
JOIN u ON u.url = b.url AND u.crawl_date = b.crawl_date AND u.attempt = b.attempt
JOIN tries t ON t.url = b.url AND t.crawl_date = b.crawl_date"""

FAILED_REQUESTS_SQL = f"""
WITH u AS ({USABLE_CAPTURES_SQL})
SELECT url, crawl_date, count(DISTINCT attempt) AS attempts, max(attempt) AS max_attempt,
  (array_agg(error ORDER BY attempt DESC))[1] AS last_error,
  bool_or(usable AND attempt > budget) AS usable_later
FROM u GROUP BY url, crawl_date
HAVING NOT bool_or(usable AND attempt <= budget)"""

RUN_REPORT_SQL = f"""
WITH u AS ({USABLE_CAPTURES_SQL}),
per_url AS (SELECT crawl_date, kind, url, bool_or(usable AND attempt <= budget) AS ok,
              count(*) AS n, min(fetched_at) AS f0, max(fetched_at) AS f1
            FROM u GROUP BY crawl_date, kind, url)
SELECT crawl_date, kind, count(*) AS requests, sum(ok::INT)::BIGINT AS ok,
  (count(*) - sum(ok::INT))::BIGINT AS failed, sum(n)::BIGINT AS captures,
  min(f0) AS first_fetch, max(f1) AS last_fetch
FROM per_url GROUP BY crawl_date, kind"""

RETRY_HISTOGRAM_SQL = f"""
WITH g AS (SELECT DISTINCT url, crawl_date, {KIND_SQL} AS kind FROM captures),
f AS ({FIRST_VALID_ATTEMPT_SQL})
SELECT g.kind, f.attempt AS tries, count(*) AS requests
FROM g LEFT JOIN f ON f.url = g.url AND f.crawl_date = g.crawl_date
GROUP BY g.kind, f.attempt"""

LATE_CAPTURES_SQL = f"""
WITH k AS (SELECT url, attempt, crawl_date, fetched_at, {KIND_SQL} AS kind FROM captures
           WHERE {_utc_date("fetched_at")} > crawl_date)
SELECT crawl_date, kind, count(DISTINCT (url, attempt)) AS late,
  floor((epoch_us(max(fetched_at)) - epoch_us(CAST(crawl_date AS TIMESTAMP)) - 86400000000) / 1e6)::BIGINT
    AS max_delay_s
FROM k GROUP BY crawl_date, kind"""

DUPLICATE_CAPTURES_SQL = """
SELECT url, attempt, crawl_date, count(*) AS copies FROM captures
GROUP BY url, attempt, crawl_date HAVING count(*) > 1"""

DISTINCT_DOCTOR_ROWS_SQL = """
SELECT min(seq) AS seq, name, url, doctor_id FROM doctor_list GROUP BY name, url, doctor_id"""

HOSPITAL_ID_COUNTS_SQL = """
SELECT hosp_id, count(*) AS n FROM hospital_list GROUP BY hosp_id"""

DAILY_LIST_KEEP_LAST_SQL = """
SELECT max(seq) AS seq, homepage FROM daily_list GROUP BY homepage
HAVING homepage IS NOT NULL AND length(homepage) > 0"""

DOCTOR_LIST_REQUIRED_SQL = """
SELECT seq, name, url, doctor_id FROM doctor_list
WHERE doctor_id IS NOT NULL AND url IS NOT NULL AND length(url) > 0"""

SEED_COVERAGE_SQL = """
SELECT 'doctor_list' AS list, count(*) AS raw,
  count(DISTINCT CASE WHEN length(doctor_id) > 0 THEN doctor_id END) AS usable FROM doctor_list
UNION ALL
SELECT 'daily_list', count(*), count(DISTINCT CASE WHEN length(homepage) > 0 THEN homepage END) FROM daily_list
UNION ALL
SELECT 'hospital_list', count(*), count(DISTINCT CASE WHEN length(hosp_id) > 0 THEN hosp_id END) FROM hospital_list"""

SEED_UNION_SQL = """
SELECT 'doctor_list' AS list, seq, name, url, doctor_id, NULL::VARCHAR AS homepage, NULL::VARCHAR AS hosp_id
FROM doctor_list
UNION ALL SELECT 'daily_list', seq, NULL, NULL, NULL, homepage, NULL FROM daily_list
UNION ALL SELECT 'hospital_list', seq, NULL, NULL, NULL, NULL, hosp_id FROM hospital_list"""

DAILY_LIST_CONTIGUOUS_SHARDS_SQL = f"""
WITH r AS (SELECT seq, homepage, row_number() OVER (ORDER BY seq) AS rn, count(*) OVER () AS n FROM daily_list)
SELECT seq, homepage, ((rn - 1) // ceil(n / {SHARDS})::BIGINT + 1)::INT AS batch_id FROM r"""

DAILY_LIST_ROUND_ROBIN_SHARDS_SQL = f"""
WITH r AS (SELECT seq, homepage, row_number() OVER (ORDER BY seq) AS rn FROM daily_list)
SELECT seq, homepage, ((rn - 1) % {SHARDS} + 1)::INT AS batch_id FROM r"""

DAILY_LIST_ONE_SHARD_SQL = f"""
SELECT seq, homepage FROM ({DAILY_LIST_CONTIGUOUS_SHARDS_SQL}) WHERE batch_id = {SHARD}"""

DOCTOR_LIST_ROWS_SQL = f"""
WITH r AS (SELECT row_number() OVER (ORDER BY seq) AS pos, seq, name, url, doctor_id FROM doctor_list)
SELECT * FROM r WHERE pos BETWEEN {ROW_FROM} AND {ROW_TO}"""

DOCTOR_LIST_AS_READ_SQL = "SELECT seq, name, url, doctor_id FROM doctor_list"

# Bodies as text in which every byte outside printable ASCII reads as '\xNN'; labels are
# then matched by their GBK or UTF-8 bytes, picked by the declared charset.  Line breaks,
# tabs and quotes are restored, so '.' stops at the end of a line as on decoded text.
_BYTES_AS_TEXT = (r"replace(replace(replace(replace(replace(CAST(body AS VARCHAR), '\x0A', chr(10)), "
                  r"'\x0D', chr(13)), '\x09', chr(9)), '\x22', chr(34)), '\x27', chr(39))")

# Gift job: pager '共 … 页' and dates after '时间：' (GBK bytes CA B1 BC E4 A3 BA).
GIFTS_SQL = rf"""
WITH ids AS (SELECT DISTINCT doctor_id FROM doctor_list WHERE doctor_id IS NOT NULL),
g AS (SELECT DISTINCT url, attempt, fetched_at, upper(coalesce(charset, '')) = 'GBK' AS gbk,
        {_BYTES_AS_TEXT} AS t
      FROM captures
      WHERE contains(url, '/ajaxgetpresentlist.htm') AND body IS NOT NULL AND octet_length(body) > 0
        AND attempt <= 11),
p AS (SELECT *, CASE WHEN gbk THEN regexp_extract(t, '\\xB9\\xB2(.+)\\xD2\\xB3', 1)
                     ELSE regexp_extract(t, '\\xE5\\x85\\xB1(.+)\\xE9\\xA1\\xB5', 1) END AS pager
      FROM g),
first_ok AS (SELECT url, min(attempt) AS attempt FROM p WHERE pager <> '' GROUP BY url),
n AS (SELECT i.doctor_id,
        TRY_CAST(nullif(regexp_extract(regexp_replace(p.pager, '\\x[0-9A-F][0-9A-F]', '', 'g'), '[0-9]+'), '')
                 AS BIGINT) AS n
      FROM ids i
      JOIN first_ok f ON f.url = 'http://www.yiyuan.test/api/doctor/' || i.doctor_id || '/ajaxgetpresentlist.htm?p=1'
      JOIN p ON p.url = f.url AND p.attempt = f.attempt),
pages AS (SELECT doctor_id, unnest(range(1, n + 1)) AS page FROM n WHERE n >= 1),
chosen AS (SELECT url, min(attempt) AS attempt FROM g GROUP BY url),
dates AS (
  SELECT pg.doctor_id, {_utc_date("g.fetched_at")} AS date,
    unnest(CASE WHEN g.gbk THEN regexp_extract_all(g.t, '\\xCA\\xB1\\xBC\\xE4\\xA3\\xBA([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1)
                ELSE regexp_extract_all(g.t, '\\xE6\\x97\\xB6\\xE9\\x97\\xB4\\xEF\\xBC\\x9A([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1)
           END) AS d
  FROM pages pg
  JOIN chosen c ON c.url = 'http://www.yiyuan.test/api/doctor/' || pg.doctor_id || '/ajaxgetpresentlist.htm?p=' || pg.page
  JOIN g ON g.url = c.url AND g.attempt = c.attempt)
SELECT s.name AS doctor_name, s.doctor_id, CAST(try_strptime(d.d, '%Y-%m-%d') AS DATE) AS gift_time, d.date
FROM doctor_list s JOIN dates d ON d.doctor_id = s.doctor_id"""

# Vote job: profile -> vote index link -> (pinyin, id) -> both periods' paged JSON, with
# the period kept (0 recent, 1 older than two years); the votes table drops it.
_VOTE_DATE = """CASE WHEN regexp_full_match(t2, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN CAST(try_strptime(t2, '%Y-%m-%d') AS DATE) END"""
VOTES_WITH_PERIOD_SQL = rf"""
WITH seeds AS (SELECT DISTINCT name, nullif(regexp_extract(url, '/touch/doctor/(.+)\.htm', 1), '') AS doctor_id
               FROM (SELECT DISTINCT name, url, doctor_id FROM doctor_list)),
ids AS (SELECT DISTINCT nullif(regexp_extract(url, '/touch/doctor/(.+)\.htm', 1), '') AS doctor_id,
               'https:' || url AS purl FROM doctor_list),
prof AS (SELECT url, attempt,
           regexp_extract({_BYTES_AS_TEXT}, '//m\.yiyuan\.test/jingyan/all-[^"''<>\s]+?\.htm', 0) AS link
         FROM captures
         WHERE regexp_matches(url, '^https?://[^/]+/touch/doctor/[^/?]+\.htm$') AND body IS NOT NULL
           AND NOT contains(url, '/loadmorearticle?') AND attempt <= 12),
hop1 AS (SELECT url, arg_min(link, attempt) AS link FROM prof WHERE link <> '' GROUP BY url),
idx AS (SELECT url, attempt,
          regexp_extract({_BYTES_AS_TEXT}, 'doctorPinyin:"([^"]+)"', 1) AS p,
          regexp_extract({_BYTES_AS_TEXT}, 'doctorId:"([^"]+)"', 1) AS d
        FROM captures WHERE contains(url, '/jingyan/') AND body IS NOT NULL AND attempt <= 12),
hop2 AS (SELECT url, arg_min(p, attempt) AS p, arg_min(d, attempt) AS d FROM idx
         WHERE p <> '' AND d <> '' GROUP BY url),
keys AS (SELECT i.doctor_id, h2.p, h2.d FROM ids i JOIN hop1 h1 ON h1.url = i.purl
         JOIN hop2 h2 ON h2.url = 'https:' || h1.link),
vp AS (SELECT url, attempt, fetched_at, try(decode(body)) AS t FROM captures
       WHERE contains(url, '/ajaxshowlist?') AND body IS NOT NULL AND attempt <= 12),
vchosen AS (SELECT url, min(attempt) AS attempt FROM vp
            WHERE json_valid(t) AND starts_with(ltrim(t), '{{') GROUP BY url),
vpage AS (SELECT DISTINCT c.url, vp.fetched_at, vp.t FROM vchosen c JOIN vp USING (url, attempt)),
base AS (SELECT k.doctor_id, k.p, k.d, per.period,
           'https://m.yiyuan.test/ndoctor/ajaxshowlist?is2YearsAgo=' || per.period || '&diseasekey=all&doctorPinyin='
             || k.p || '&doctorId=' || k.d || '&pinyinRef=' || k.p || '&num=' AS prefix
         FROM keys k CROSS JOIN (VALUES (0), (1)) per(period)),
n AS (SELECT b.doctor_id, b.prefix, b.period,
        CASE WHEN regexp_full_match(trim(json_extract_string(v.t, '$.data.pageInfo.totalPage')), '[0-9]+')
             THEN TRY_CAST(trim(json_extract_string(v.t, '$.data.pageInfo.totalPage')) AS BIGINT) END AS n
      FROM base b JOIN vpage v ON v.url = b.prefix || '1&size=10'),
pages AS (SELECT doctor_id, prefix, period, unnest(range(1, n + 1)) AS page FROM n WHERE n >= 1),
items AS (SELECT pg.doctor_id, pg.period, {_utc_date("v.fetched_at")} AS as_of,
            unnest(CASE WHEN json_type(v.t, '$.data.list') = 'ARRAY' THEN json_extract(v.t, '$.data.list[*]') END) AS e
          FROM pages pg JOIN vpage v ON v.url = pg.prefix || pg.page || '&size=10'),
f AS (SELECT doctor_id, period, as_of,
        json_extract_string(e, '$.typeDesc') AS category, json_extract_string(e, '$.effect') AS effect,
        json_extract_string(e, '$.attitude') AS attitude,
        CASE WHEN regexp_full_match(trim(json_extract_string(e, '$.postCnt')), '[0-9]+')
             THEN TRY_CAST(trim(json_extract_string(e, '$.postCnt')) AS BIGINT) END AS reply_no,
        regexp_replace(json_extract_string(e, '$.time'), ' .+', '') AS t0,
        json_extract_string(e, '$.jsdetailurl') AS vote_url
      FROM items),
g AS (SELECT *, replace(replace(t0, '今天', strftime(as_of, '%Y-%m-%d')), '昨天',
                        strftime(as_of - INTERVAL 1 DAY, '%Y-%m-%d')) AS t1 FROM f),
h AS (SELECT *, CASE WHEN length(t1) < 10 THEN year(as_of) || '-' || t1 ELSE t1 END AS t2 FROM g)
SELECT s.name AS doctor_name, h.doctor_id, category, effect, attitude, reply_no, {_VOTE_DATE} AS vote_time, vote_url,
  period
FROM h JOIN seeds s ON s.doctor_id = h.doctor_id"""

VOTES_SQL = """SELECT doctor_name, doctor_id, category, effect, attitude, reply_no, vote_time, vote_url
FROM (""" + VOTES_WITH_PERIOD_SQL + ")"

VOTE_KEYS_SQL = VOTES_WITH_PERIOD_SQL.split("vp AS (")[0].rstrip().rstrip(",") + r"""
SELECT DISTINCT i.doctor_id, 'https:' || h1.link AS vote_index_url, h2.p AS pinyin, h2.d AS vote_doctor_id
FROM ids i JOIN hop1 h1 ON h1.url = i.purl JOIN hop2 h2 ON h2.url = 'https:' || h1.link
WHERE i.doctor_id IS NOT NULL"""

# Article job: page count from page 1, one row per <li> item of every valid page.
_ARTICLE_BASE_SQL = r"""
WITH seeds AS (SELECT DISTINCT name, nullif(regexp_extract(url, '/touch/doctor/(.+)\.htm', 1), '') AS doctor_id
               FROM (SELECT DISTINCT name, url, doctor_id FROM doctor_list)),
ids AS (SELECT DISTINCT doctor_id FROM seeds WHERE doctor_id IS NOT NULL),
ap AS (SELECT url, attempt, fetched_at, try(decode(body)) AS t FROM captures
       WHERE contains(url, '/loadmorearticle?') AND body IS NOT NULL AND attempt <= 12),
chosen AS (SELECT url, min(attempt) AS attempt FROM ap
           WHERE json_valid(t) AND starts_with(ltrim(t), '{') GROUP BY url),
page AS (SELECT DISTINCT c.url, ap.fetched_at, ap.t FROM chosen c JOIN ap USING (url, attempt)),
first AS (SELECT i.doctor_id, 'https://m.yiyuan.test/touch/doctor/loadmorearticle?id=' || i.doctor_id AS prefix,
            p.url IS NOT NULL AS valid,
            CASE WHEN regexp_full_match(trim(json_extract_string(p.t, '$.pageInfo.pages')), '[0-9]+')
                 THEN TRY_CAST(trim(json_extract_string(p.t, '$.pageInfo.pages')) AS BIGINT) END AS n
          FROM ids i
          LEFT JOIN page p ON p.url = 'https://m.yiyuan.test/touch/doctor/loadmorearticle?id=' || i.doctor_id || '&p=1'
          WHERE EXISTS (SELECT 1 FROM captures c
                        WHERE c.url = 'https://m.yiyuan.test/touch/doctor/loadmorearticle?id=' || i.doctor_id || '&p=1')),
stubs AS (SELECT doctor_id, CASE WHEN NOT valid OR n IS NULL THEN 'no_page_count' ELSE 'zero_pages' END AS reason
          FROM first WHERE NOT valid OR n IS NULL OR n = 0)"""

ARTICLE_STUBS_SQL = _ARTICLE_BASE_SQL + """
SELECT DISTINCT s.name AS doctor_name, s.doctor_id, st.reason FROM stubs st JOIN seeds s USING (doctor_id)"""

_ENTITIES = "replace(replace(replace(replace(replace({x}, '&quot;', '\"'), '&lt;', '<'), '&gt;', '>'), '&#39;', ''''), '&amp;', '&')"
_WS = "' ' || chr(9) || chr(13) || chr(10)"

ARTICLES_SQL = _ARTICLE_BASE_SQL + rf""",
pages AS (SELECT doctor_id, prefix, unnest(range(1, n + 1)) AS page FROM first WHERE valid AND n >= 1),
got AS (SELECT pg.doctor_id, {_utc_date("p.fetched_at")} AS as_of, json_extract_string(p.t, '$.content') AS content
        FROM pages pg JOIN page p ON p.url = pg.prefix || '&p=' || pg.page),
keep AS (SELECT doctor_id FROM got GROUP BY doctor_id HAVING bool_or(coalesce(contains(content, '<div'), false))),
items AS (SELECT g.doctor_id, g.as_of, unnest(string_split(g.content, '<li>')[2:]) AS it
          FROM got g WHERE g.doctor_id IN (SELECT doctor_id FROM keep)),
f AS (SELECT doctor_id, as_of,
        CASE WHEN regexp_matches(it, '<a href="') THEN {_ENTITIES.format(x="regexp_extract(it, '<a href=\"([^\"]*)\"', 1)")} END
          AS article_link,
        nullif(trim({_ENTITIES.format(x="regexp_extract(it, '<p class=\"l-title\">([^<]*)</p>', 1)")}, {_WS}), '')
          AS article_title,
        nullif(trim(regexp_extract(it, '<span class="l-l-pay">([^<]*)</span>', 1), {_WS}), '') AS label,
        regexp_extract(it, '<div class="l-i-publish fl"><span>([^<]*)</span>', 1) AS t0,
        regexp_replace(regexp_extract(it, '<span class="l-i-e-number"><span>([^<]*)</span>', 1), '[,\s]', '', 'g') AS r0
      FROM items),
g AS (SELECT *, replace(replace(trim(t0, {_WS}), '今天', strftime(as_of, '%Y-%m-%d')), '昨天',
                        strftime(as_of - INTERVAL 1 DAY, '%Y-%m-%d')) AS t1,
        TRY_CAST(replace(r0, '万', '') AS DECIMAL(30, 6)) AS num FROM f),
h AS (SELECT *, CASE WHEN length(t1) < 10 THEN year(as_of) || '-' || t1 ELSE t1 END AS t2 FROM g),
rows AS (
  SELECT doctor_id, article_link, article_title, label,
    CASE WHEN regexp_full_match(t2, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime(t2, '%Y-%m-%d') AS DATE) END
      AS article_time,
    CAST(trunc(CASE WHEN contains(r0, '万') THEN num * 10000 ELSE num END) AS BIGINT) AS read_account,
    as_of AS date
  FROM h
  UNION ALL
  SELECT doctor_id, NULL, NULL, NULL, NULL, NULL, NULL FROM stubs)
SELECT s.name AS doctor_name, r.doctor_id, r.article_link, r.article_title, r.label, r.article_time,
  r.read_account, r.date
FROM rows r JOIN seeds s USING (doctor_id)"""

# Reports.  Each statement reads job outputs by name (articles, votes, gifts,
# affiliations, hospitals, daily_info, daily_profile).  Those built only on the article,
# vote and gift jobs also exist as whole statements over the input tables.
TOP_ARTICLES_REPORT_SQL = f"""
WITH per AS (SELECT doctor_id, article_link, max(read_account) AS read_account,
               arg_max(struct_pack(t := article_title), read_account).t AS article_title
             FROM articles WHERE article_link IS NOT NULL AND read_account IS NOT NULL
             GROUP BY doctor_id, article_link),
r AS (SELECT *, rank() OVER (ORDER BY read_account DESC) AS rank FROM per)
SELECT rank, doctor_id, article_link, article_title, read_account FROM r WHERE rank <= {TOP_ARTICLES}"""

ARTICLE_READS_REPORT_SQL = """
WITH base AS (SELECT DISTINCT doctor_id, article_link, label, read_account FROM articles
              WHERE article_link IS NOT NULL AND doctor_id IS NOT NULL)
SELECT doctor_id, count(DISTINCT article_link) AS articles, sum(read_account)::BIGINT AS reads,
  quantile_disc(read_account, 0.5)::BIGINT AS median_reads,
  count(DISTINCT CASE WHEN label = '付费' THEN article_link END) AS paid,
  count(DISTINCT CASE WHEN label = '付费' THEN article_link END) / count(DISTINCT article_link) AS paid_share
FROM base GROUP BY doctor_id"""

VOTES_BY_MONTH_REPORT_SQL = """
SELECT doctor_id, CAST(date_trunc('month', vote_time) AS DATE) AS month, category, count(*) AS votes,
  coalesce(sum(reply_no), 0)::BIGINT AS replies
FROM votes WHERE vote_time IS NOT NULL GROUP BY ALL"""

GIFTS_BY_MONTH_REPORT_SQL = """
WITH listed AS (SELECT doctor_id, count(*) AS r FROM doctor_list WHERE doctor_id IS NOT NULL GROUP BY doctor_id),
per AS (SELECT doctor_id, gift_time, count(*) AS n FROM gifts WHERE gift_time IS NOT NULL GROUP BY ALL)
SELECT CAST(date_trunc('month', gift_time) AS DATE) AS month, sum(n // r)::BIGINT AS gifts,
  count(DISTINCT doctor_id) AS doctors
FROM per JOIN listed USING (doctor_id) GROUP BY ALL"""



def _over(name: str, job_sql: str, report_sql: str) -> str:
    """A report statement with the job's statement bound to ``name`` in front of it."""
    body = report_sql.strip()
    if body.upper().startswith("WITH "):
        return f"WITH {name} AS ({job_sql}),\n{body[5:]}"
    return f"WITH {name} AS ({job_sql})\n{body}"


TOP_ARTICLES_SQL = _over("articles", ARTICLES_SQL, TOP_ARTICLES_REPORT_SQL)
ARTICLE_READS_SQL = _over("articles", ARTICLES_SQL, ARTICLE_READS_REPORT_SQL)
VOTES_BY_MONTH_SQL = _over("votes", VOTES_SQL, VOTES_BY_MONTH_REPORT_SQL)

DOCTOR_SUMMARY_REPORT_SQL = """
WITH ids AS (SELECT doctor_id, count(*) AS listed FROM doctor_list WHERE doctor_id IS NOT NULL GROUP BY doctor_id),
aff AS (SELECT doctor_id, max(doc_title) AS doc_title, max(hosp_id) AS hosp_id FROM affiliations
        WHERE doctor_id IS NOT NULL GROUP BY doctor_id),
links AS (SELECT doctor_id, article_link, max(read_account) AS r FROM articles
          WHERE article_link IS NOT NULL GROUP BY ALL),
art AS (SELECT doctor_id, count(*) AS articles, sum(r)::BIGINT AS reads FROM links GROUP BY doctor_id),
vot AS (SELECT doctor_id, count(*) AS votes FROM votes GROUP BY doctor_id),
gft AS (SELECT doctor_id, count(*) AS gifts FROM gifts GROUP BY doctor_id)
SELECT i.doctor_id, a.doc_title, a.hosp_id, coalesce(t.articles, 0) AS articles, t.reads,
  coalesce(v.votes, 0) AS votes, coalesce(g.gifts // i.listed, 0)::BIGINT AS gifts
FROM ids i LEFT JOIN aff a USING (doctor_id) LEFT JOIN art t USING (doctor_id)
LEFT JOIN vot v USING (doctor_id) LEFT JOIN gft g USING (doctor_id)"""

HOSPITAL_DOCTOR_COUNTS_REPORT_SQL = """
WITH a AS (SELECT * FROM affiliations WHERE hosp_id IS NOT NULL),
c AS (SELECT hosp_id, count(DISTINCT doctor_id) AS doctors,
        count(DISTINCT CASE WHEN length(doc_title) > 0 THEN doctor_id END) AS titled FROM a GROUP BY hosp_id)
SELECT c.hosp_id, h.hosp_name, h.hosp_level, c.doctors, c.titled FROM c LEFT JOIN hospitals h USING (hosp_id)"""

VOTE_SATISFACTION_REPORT_SQL = """
WITH pairs AS (SELECT DISTINCT doctor_id, hosp_id FROM affiliations WHERE hosp_id IS NOT NULL),
j AS (SELECT p.hosp_id, v.effect FROM votes v JOIN pairs p USING (doctor_id))
SELECT hosp_id, count(*) AS votes,
  count(*) FILTER (WHERE length(effect) > 0 AND effect <> '还不知道') AS rated,
  count(*) FILTER (WHERE effect IN ('满意', '很满意')) AS satisfied,
  CASE WHEN count(*) FILTER (WHERE length(effect) > 0 AND effect <> '还不知道') > 0
       THEN (count(*) FILTER (WHERE effect IN ('满意', '很满意')))
            / (count(*) FILTER (WHERE length(effect) > 0 AND effect <> '还不知道')) END AS share
FROM j GROUP BY hosp_id"""

TITLE_GRADE_REPORT_SQL = """
WITH a AS (SELECT DISTINCT doctor_id, doc_title, hosp_id FROM affiliations WHERE doctor_id IS NOT NULL)
SELECT a.doc_title, h.hosp_level, count(DISTINCT a.doctor_id) AS doctors
FROM a LEFT JOIN hospitals h USING (hosp_id) GROUP BY ALL"""

HOSPITAL_RANKING_REPORT_SQL = """
SELECT hosp_id, hosp_level, pa_satisfaction,
  dense_rank() OVER (PARTITION BY hosp_level ORDER BY pa_satisfaction DESC)::INT AS rank,
  CASE WHEN hosp_good + hosp_bad <> 0 THEN hosp_good / (hosp_good + hosp_bad) END AS good_share
FROM hospitals WHERE pa_satisfaction IS NOT NULL"""

DOCTOR_MONTHS_REPORT_SQL = """
WITH listed AS (SELECT doctor_id, count(*) AS n FROM doctor_list GROUP BY doctor_id),
a AS (SELECT doctor_id, date_trunc('month', article_time)::DATE AS month, count(DISTINCT article_link) AS articles
      FROM articles WHERE article_link IS NOT NULL AND article_time IS NOT NULL GROUP BY ALL),
v AS (SELECT doctor_id, date_trunc('month', vote_time)::DATE AS month, count(*) AS votes
      FROM votes WHERE vote_time IS NOT NULL GROUP BY ALL),
g AS (SELECT doctor_id, date_trunc('month', gift_time)::DATE AS month, count(*) // any_value(n) AS gifts
      FROM gifts JOIN listed USING (doctor_id) WHERE gift_time IS NOT NULL GROUP BY ALL),
span AS (SELECT doctor_id, min(month) AS first, max(month) AS last
         FROM (SELECT doctor_id, month FROM a UNION ALL SELECT doctor_id, month FROM v
               UNION ALL SELECT doctor_id, month FROM g) WHERE doctor_id IS NOT NULL GROUP BY doctor_id),
m AS (SELECT doctor_id, unnest(generate_series(first, last, INTERVAL 1 MONTH))::DATE AS month FROM span)
SELECT doctor_id, month, coalesce(articles, 0) AS articles, coalesce(votes, 0) AS votes, coalesce(gifts, 0) AS gifts
FROM m LEFT JOIN a USING (doctor_id, month) LEFT JOIN v USING (doctor_id, month) LEFT JOIN g USING (doctor_id, month)"""

FIELD_FILL_RATES_REPORT_SQL = """
WITH i AS (SELECT 'info' AS page, crawl_date, count(*) OVER (PARTITION BY crawl_date) AS pages,
             COLUMNS(* EXCLUDE (time, crawl_date))::VARCHAR FROM daily_info),
s AS (SELECT 'site' AS page, crawl_date, count(*) OVER (PARTITION BY crawl_date) AS pages,
        COLUMNS(* EXCLUDE (time, crawl_date, doc_homepage))::VARCHAR FROM daily_profile),
u AS (FROM i UNPIVOT INCLUDE NULLS (x FOR field IN (COLUMNS(* EXCLUDE (page, crawl_date, pages))))
      UNION ALL
      FROM s UNPIVOT INCLUDE NULLS (x FOR field IN (COLUMNS(* EXCLUDE (page, crawl_date, pages))))),
c AS (SELECT page, crawl_date, field, any_value(pages) AS pages, count(*) FILTER (WHERE length(x) > 0) AS filled
      FROM u GROUP BY ALL)
SELECT *, filled / pages AS share,
  lag(filled / pages) OVER (PARTITION BY page, field ORDER BY crawl_date) AS previous_share FROM c"""

TOP_VOTED_REPORT_SQL = f"""
WITH per AS (SELECT doctor_id, count(*) AS votes FROM votes GROUP BY doctor_id),
r AS (SELECT *, rank() OVER (ORDER BY votes DESC) AS rank FROM per),
h AS (SELECT doctor_id, max(hosp_id) AS hosp_id FROM affiliations WHERE doctor_id IS NOT NULL GROUP BY doctor_id)
SELECT r.rank, r.doctor_id, r.votes, h.hosp_id FROM r LEFT JOIN h USING (doctor_id) WHERE r.rank <= {TOP_DOCTORS}"""

COUNTER_RECONCILE_REPORT_SQL = """
SELECT i.homepage, i.crawl_date, i.tl_num AS info_tl_num, p.tl_num AS site_tl_num,
  i.gift_num AS info_gift_num, p.gift_num AS site_gift_num
FROM daily_info i JOIN daily_profile p ON p.doc_homepage = i.homepage AND p.crawl_date = i.crawl_date
WHERE i.tl_num IS DISTINCT FROM p.tl_num OR i.gift_num IS DISTINCT FROM p.gift_num"""

DAILY_COUNTER_DELTAS_REPORT_SQL = """
WITH w AS (SELECT doc_homepage, crawl_date,
  lag(crawl_date) OVER s AS prev_date,
  visit_total - lag(visit_total) OVER s AS d_visit, total_patient - lag(total_patient) OVER s AS d_patient,
  tl_num - lag(tl_num) OVER s AS d_tl, gift_num - lag(gift_num) OVER s AS d_gift
  FROM daily_profile WINDOW s AS (PARTITION BY doc_homepage ORDER BY crawl_date))
SELECT * FROM w WHERE prev_date IS NOT NULL"""

DOCTOR_GROWTH_REPORT_SQL = """
WITH d AS (SELECT homepage, crawl_date, arg_max(info_visit_total, time) AS v FROM daily_info
           WHERE info_visit_total IS NOT NULL AND homepage IS NOT NULL GROUP BY homepage, crawl_date)
SELECT homepage, min(crawl_date) AS first_date, max(crawl_date) AS last_date, count(*) AS days,
  arg_min(v, crawl_date) AS first_visits, arg_max(v, crawl_date) AS last_visits,
  arg_max(v, crawl_date) - arg_min(v, crawl_date) AS growth
FROM d GROUP BY homepage"""

STALE_PROFILES_REPORT_SQL = f"""
WITH t AS (SELECT doc_homepage, crawl_date,
  replace(replace(ol_time, '今天', strftime(crawl_date, '%Y-%m-%d')), '昨天',
          strftime(crawl_date - INTERVAL 1 DAY, '%Y-%m-%d')) AS x FROM daily_profile),
d AS (SELECT doc_homepage, crawl_date,
  CASE WHEN regexp_full_match(x, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime(x, '%Y-%m-%d') AS DATE) END
    AS last_online FROM t)
SELECT doc_homepage, crawl_date, last_online, (crawl_date - last_online)::INT AS days_offline
FROM d WHERE crawl_date - last_online > {STALE_DAYS}"""

DOCTOR_LATEST_REPORT_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY doc_homepage ORDER BY crawl_date DESC, time DESC) AS k,
             count(DISTINCT crawl_date) OVER (PARTITION BY doc_homepage) AS seen_days FROM daily_profile)
SELECT doc_homepage, crawl_date, doc_name, doc_hosp, attribution, visit_total, article, total_patient, open_time,
  seen_days FROM r WHERE k = 1"""

SERVICE_FLAGS_REPORT_SQL = """
SELECT crawl_date, count(*) AS sites,
  count(*) FILTER (WHERE length(online_consult) > 0) AS consult,
  count(*) FILTER (WHERE length(personal_dc) > 0) AS family,
  count(*) FILTER (WHERE length(oder) > 0) AS booking,
  count(*) FILTER (WHERE length(doc_team) > 0) AS team,
  count(*) FILTER (WHERE length(online_consult) > 0) / count(*) AS share_consult,
  count(*) FILTER (WHERE length(personal_dc) > 0) / count(*) AS share_family,
  count(*) FILTER (WHERE length(oder) > 0) / count(*) AS share_booking,
  count(*) FILTER (WHERE length(doc_team) > 0) / count(*) AS share_team
FROM daily_profile GROUP BY crawl_date"""

PROFILE_CHANGES_REPORT_SQL = """
WITH w AS (SELECT *, lag(crawl_date) OVER s AS prev,
  lag(online_consult) OVER s AS o1, lag(personal_dc) OVER s AS o2, lag(oder) OVER s AS o3,
  lag(doc_team) OVER s AS o4, lag(doc_group) OVER s AS o5, lag(attribution) OVER s AS o6
  FROM daily_profile WINDOW s AS (PARTITION BY doc_homepage ORDER BY crawl_date)),
c AS (
  SELECT doc_homepage, crawl_date, 'online_consult' AS field, o1 AS old_value, online_consult AS new_value FROM w WHERE prev IS NOT NULL
  UNION ALL SELECT doc_homepage, crawl_date, 'personal_dc', o2, personal_dc FROM w WHERE prev IS NOT NULL
  UNION ALL SELECT doc_homepage, crawl_date, 'oder', o3, oder FROM w WHERE prev IS NOT NULL
  UNION ALL SELECT doc_homepage, crawl_date, 'doc_team', o4, doc_team FROM w WHERE prev IS NOT NULL
  UNION ALL SELECT doc_homepage, crawl_date, 'doc_group', o5, doc_group FROM w WHERE prev IS NOT NULL
  UNION ALL SELECT doc_homepage, crawl_date, 'attribution', o6, attribution FROM w WHERE prev IS NOT NULL)
SELECT * FROM c WHERE old_value IS DISTINCT FROM new_value"""

STAGE_COVERAGE_REPORT_SQL = """
WITH days AS (SELECT DISTINCT crawl_date FROM captures),
s AS (SELECT count(DISTINCT homepage) AS seeds FROM daily_list WHERE length(homepage) > 0),
i AS (SELECT crawl_date, count(*) AS info_rows, count(*) FILTER (WHERE length(homepage) > 0) AS with_site
      FROM daily_info GROUP BY crawl_date),
p AS (SELECT crawl_date, count(*) AS profiles FROM daily_profile GROUP BY crawl_date)
SELECT d.crawl_date, s.seeds, coalesce(i.info_rows, 0) AS info_rows, coalesce(i.with_site, 0) AS with_site,
  coalesce(p.profiles, 0) AS profiles
FROM days d CROSS JOIN s LEFT JOIN i USING (crawl_date) LEFT JOIN p USING (crawl_date)"""

JSON_PAYLOADS_SQL = r"""
WITH c AS (SELECT url, attempt, crawl_date, try(decode(body)) AS t, contains(url, '/loadmorearticle?') AS art
           FROM captures
           WHERE body IS NOT NULL AND (contains(url, '/loadmorearticle?') OR contains(url, '/ajaxshowlist?'))),
v0 AS (SELECT *, coalesce(json_valid(t) AND starts_with(ltrim(t), '{'), false) AS ok FROM c),
v AS (SELECT *, CASE WHEN ok AND art THEN json_extract_string(t, '$.pageInfo.pages')
                     WHEN ok THEN json_extract_string(t, '$.data.pageInfo.totalPage') END AS pc FROM v0)
SELECT url, attempt, crawl_date, NOT ok AS corrupt,
  CASE WHEN ok AND regexp_full_match(trim(pc), '[0-9]+') THEN TRY_CAST(trim(pc) AS BIGINT) END AS page_count,
  CASE WHEN NOT ok THEN NULL
       WHEN art THEN CASE WHEN json_type(t, '$.content') = 'VARCHAR'
                          THEN len(regexp_extract_all(json_extract_string(t, '$.content'), '<li[\s>/]')) END
       ELSE CASE WHEN json_type(t, '$.data.list') = 'ARRAY' THEN json_array_length(t, '$.data.list') END
  END::BIGINT AS items
FROM v"""

# Page requests implied by each paged endpoint's first page (as chosen by first_valid_attempt).
EXPAND_PAGES_SQL = rf"""
WITH f AS ({FIRST_VALID_ATTEMPT_SQL}),
first AS (SELECT DISTINCT c.url, c.charset, c.body,
            CASE WHEN contains(c.url, '/loadmorearticle?') THEN 'article_page'
                 WHEN contains(c.url, '/ajaxshowlist?') THEN 'vote_page' ELSE 'gift_page' END AS kind
          FROM f JOIN captures c ON c.url = f.url AND c.crawl_date = f.crawl_date AND c.attempt = f.attempt
          WHERE (contains(c.url, '/loadmorearticle?') AND ends_with(c.url, 'p=1'))
             OR (contains(c.url, '/ajaxgetpresentlist.htm') AND ends_with(c.url, 'p=1'))
             OR (contains(c.url, '/ajaxshowlist?') AND contains(c.url, '&num=1&'))),
n AS (SELECT url, kind,
        CASE WHEN kind = 'article_page' THEN
               CASE WHEN regexp_full_match(trim(json_extract_string(try(decode(body)), '$.pageInfo.pages')), '[0-9]+')
                    THEN TRY_CAST(trim(json_extract_string(try(decode(body)), '$.pageInfo.pages')) AS BIGINT) END
             WHEN kind = 'vote_page' THEN
               CASE WHEN regexp_full_match(trim(json_extract_string(try(decode(body)), '$.data.pageInfo.totalPage')), '[0-9]+')
                    THEN TRY_CAST(trim(json_extract_string(try(decode(body)), '$.data.pageInfo.totalPage')) AS BIGINT) END
             ELSE TRY_CAST(nullif(regexp_extract(regexp_replace(
                    CASE WHEN upper(coalesce(charset, '')) = 'GBK'
                         THEN regexp_extract({_BYTES_AS_TEXT}, '\\xB9\\xB2(.+)\\xD2\\xB3', 1)
                         ELSE regexp_extract({_BYTES_AS_TEXT}, '\\xE5\\x85\\xB1(.+)\\xE9\\xA1\\xB5', 1) END,
                    '\\x[0-9A-F][0-9A-F]', '', 'g'), '[0-9]+'), '') AS BIGINT)
        END AS n
      FROM first),
p AS (SELECT url AS first_url, kind, unnest(range(1, n + 1)) AS page FROM n WHERE n >= 1),
u AS (SELECT first_url, page,
        CASE WHEN kind = 'vote_page' THEN replace(first_url, '&num=1&', '&num=' || page || '&')
             ELSE regexp_replace(first_url, 'p=1$', 'p=' || page) END AS url FROM p)
SELECT u.first_url, u.page, u.url, u.url IN (SELECT url FROM captures) AS captured FROM u"""

ARTICLE_ACTIVITY_REPORT_SQL = """
WITH per AS (SELECT doctor_id, article_link, min(article_time) AS t, max(read_account) AS r,
               max(CASE WHEN label = '付费' THEN 1 ELSE 0 END) AS p
             FROM articles WHERE article_link IS NOT NULL AND article_time IS NOT NULL AND doctor_id IS NOT NULL
             GROUP BY doctor_id, article_link)
SELECT doctor_id, CAST(date_trunc('month', t) AS DATE) AS month, count(*) AS articles, sum(r)::BIGINT AS reads,
  coalesce(sum(p), 0)::BIGINT AS paid
FROM per GROUP BY ALL"""

ARTICLE_ACTIVITY_SQL = _over("articles", ARTICLES_SQL, ARTICLE_ACTIVITY_REPORT_SQL)

VOTE_EFFECT_BY_CATEGORY_REPORT_SQL = """
WITH pairs AS (SELECT DISTINCT doctor_id, hosp_id FROM affiliations WHERE hosp_id IS NOT NULL),
j AS (SELECT p.hosp_id, v.category, v.effect FROM votes v JOIN pairs p USING (doctor_id)),
c AS (SELECT hosp_id, category, count(*) AS votes,
        count(*) FILTER (WHERE length(effect) > 0 AND effect <> '还不知道') AS rated,
        count(*) FILTER (WHERE effect IN ('满意', '很满意')) AS satisfied
      FROM j GROUP BY hosp_id, category)
SELECT *, CASE WHEN rated > 0 THEN satisfied / rated END AS share FROM c"""

SITE_COUNTER_DROPS_REPORT_SQL = f"""
WITH d AS ({DAILY_COUNTER_DELTAS_REPORT_SQL}),
s AS (SELECT doc_homepage, crawl_date, prev_date, 'visit_total' AS counter, d_visit AS delta FROM d
      UNION ALL SELECT doc_homepage, crawl_date, prev_date, 'total_patient', d_patient FROM d
      UNION ALL SELECT doc_homepage, crawl_date, prev_date, 'tl_num', d_tl FROM d
      UNION ALL SELECT doc_homepage, crawl_date, prev_date, 'gift_num', d_gift FROM d)
SELECT * FROM s WHERE delta < 0"""

HOSPITAL_MOVES_REPORT_SQL = """
WITH d AS (SELECT homepage, crawl_date, arg_max(doc_hosp, struct_pack(t := time, h := doc_hosp)) AS hosp
           FROM daily_info WHERE homepage IS NOT NULL AND length(doc_hosp) > 0 GROUP BY homepage, crawl_date),
w AS (SELECT *, lag(crawl_date) OVER s AS prev_date, lag(hosp) OVER s AS old_hosp
      FROM d WINDOW s AS (PARTITION BY homepage ORDER BY crawl_date))
SELECT homepage, crawl_date, prev_date, old_hosp, hosp AS new_hosp FROM w
WHERE prev_date IS NOT NULL AND hosp <> old_hosp"""

REPLY_RATE_REPORT_SQL = """
SELECT doctor_id, count(*) AS votes, count(*) FILTER (WHERE reply_no > 0) AS replied,
  (count(*) FILTER (WHERE reply_no > 0)) / count(*) AS reply_share, coalesce(sum(reply_no), 0)::BIGINT AS replies
FROM votes WHERE doctor_id IS NOT NULL GROUP BY doctor_id"""

REPLY_RATE_SQL = _over("votes", VOTES_SQL, REPLY_RATE_REPORT_SQL)
