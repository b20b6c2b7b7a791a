"""Independent DuckDB formulations of the catalog jobs.

Each constant is one SELECT over the input tables registered as views under
their own names (``anime_docs``, ``manga_docs``, ``anime_recovered``,
``manga_recovered``, ``notfound_ids``, ``fetch_log``, ``season_pages``). The
test-suite runs them next to the Spark plans to cross-check results; they
are written from the job definitions, not derived from the Spark code.
"""

from __future__ import annotations

# ---- shared common table expressions ----------------------------------------

_CATALOG_DOCS = """
cat_anime AS (SELECT * FROM anime_docs QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_pos) = 1),
cat_manga AS (SELECT * FROM manga_docs QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_pos) = 1)"""

_GENRES = _CATALOG_DOCS + """,
anime_names AS (SELECT DISTINCT id, g.name AS name FROM (SELECT id, unnest(genres) AS g FROM cat_anime) WHERE g.name IS NOT NULL),
manga_names AS (SELECT DISTINCT id, g.name AS name FROM (SELECT id, unnest(genres) AS g FROM cat_manga) WHERE g.name IS NOT NULL),
genre AS (SELECT row_number() OVER (ORDER BY name) AS id, name
          FROM (SELECT name FROM anime_names UNION SELECT name FROM manga_names)),
anime_genre AS (SELECT n.id AS anime_id, g.id AS genre_id FROM anime_names n JOIN genre g ON g.name = n.name),
manga_genre AS (SELECT n.id AS manga_id, g.id AS genre_id FROM manga_names n JOIN genre g ON g.name = n.name)"""

_STUDIOS = _CATALOG_DOCS + """,
studio AS (SELECT DISTINCT s.id AS id, s.name AS name FROM (SELECT unnest(studios) AS s FROM cat_anime) WHERE s.id IS NOT NULL),
anime_studio AS (SELECT DISTINCT id AS anime_id, s.id AS studio_id FROM (SELECT id, unnest(studios) AS s FROM cat_anime) WHERE s.id IS NOT NULL)"""


def _count(col: str) -> str:
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN regexp_full_match({t}, '[0-9]+') THEN TRY_CAST({t} AS INTEGER) END"


_STATISTICS = _CATALOG_DOCS + f""",
stat_rows AS (
  SELECT 0 AS k, 'anime' AS endpoint, id AS title_id, CAST(mean AS DECIMAL(10,4)) AS mean, rank, popularity,
         num_list_users AS users_listed, num_scoring_users AS users_scored,
         {_count('statistics.status.watching')} AS watching,
         {_count('statistics.status.completed')} AS completed,
         {_count('statistics.status.on_hold')} AS on_hold,
         {_count('statistics.status.dropped')} AS dropped,
         {_count('statistics.status.plan_to_watch')} AS plan_to_watch
  FROM cat_anime
  UNION ALL
  SELECT 1, 'manga', id, CAST(mean AS DECIMAL(10,4)), rank, popularity, num_list_users, num_scoring_users,
         NULL, NULL, NULL, NULL, NULL
  FROM cat_manga),
statistics AS (SELECT row_number() OVER (ORDER BY k, title_id) AS id, * EXCLUDE (k) FROM stat_rows)"""


def _date_parts(col: str) -> tuple[str, str]:
    """SQL for (value, precision) of a date text column."""
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"

    def mk(y: str, m: str, d: str) -> str:
        return f"TRY_CAST(concat({y}, '-', lpad({m}, 2, '0'), '-', lpad({d}, 2, '0')) AS DATE)"

    ymd_re = "^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"
    ym_re = "^([0-9]{4})-([0-9]{1,2})$"
    y_re = "^([0-9]{4})$"
    sl_re = "^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
    ymd = (f"CASE WHEN regexp_matches({t}, '{ymd_re}') THEN "
           + mk(f"regexp_extract({t}, '{ymd_re}', 1)", f"regexp_extract({t}, '{ymd_re}', 2)",
                f"regexp_extract({t}, '{ymd_re}', 3)") + " END")
    ym = (f"CASE WHEN regexp_matches({t}, '{ym_re}') THEN "
          + mk(f"regexp_extract({t}, '{ym_re}', 1)", f"regexp_extract({t}, '{ym_re}', 2)", "'1'") + " END")
    y = f"CASE WHEN regexp_matches({t}, '{y_re}') THEN " + mk(f"regexp_extract({t}, '{y_re}', 1)", "'1'", "'1'") + " END"
    a, b, yr = (f"regexp_extract({t}, '{sl_re}', {i})" for i in (1, 2, 3))
    dmy = f"CASE WHEN regexp_matches({t}, '{sl_re}') THEN " + mk(yr, b, a) + " END"
    mdy = f"CASE WHEN regexp_matches({t}, '{sl_re}') THEN " + mk(yr, a, b) + " END"
    value = f"coalesce({ymd}, {ym}, {y}, {dmy}, {mdy})"
    precision = (f"CASE WHEN {ymd} IS NOT NULL THEN 'day' WHEN {ym} IS NOT NULL THEN 'month' "
                 f"WHEN {y} IS NOT NULL THEN 'year' WHEN {dmy} IS NOT NULL OR {mdy} IS NOT NULL THEN 'day' "
                 f"ELSE 'invalid' END")
    return value, precision


def _date_value(col: str) -> str:
    return _date_parts(col)[0]


def _ts(col: str) -> str:
    return f"CAST(TRY_CAST({col} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)"


def _title_cols(alias: str = "") -> str:
    p = f"{alias}." if alias else ""
    return (f"{p}title AS original_title, {p}alternative_titles.en AS en_title, "
            f"{p}alternative_titles.ja AS jp_title")


# ---- normalization ----------------------------------------------------------

GENRE_DIM = f"WITH {_GENRES} SELECT id, name FROM genre ORDER BY id"

STUDIO_DIM = f"WITH {_STUDIOS} SELECT id, name FROM studio ORDER BY id, name"

MEDIA_TYPE_DOMAIN = f"""WITH {_CATALOG_DOCS}
SELECT DISTINCT media_type AS value FROM (SELECT media_type FROM cat_anime UNION ALL SELECT media_type FROM cat_manga)
WHERE media_type IS NOT NULL AND media_type <> '' ORDER BY value"""

RATING_DOMAIN = f"""WITH {_CATALOG_DOCS}
SELECT DISTINCT rating AS value FROM cat_anime WHERE rating IS NOT NULL AND rating <> '' ORDER BY value"""

STATUS_DOMAIN = f"""WITH {_CATALOG_DOCS}
SELECT DISTINCT status AS value FROM (SELECT status FROM cat_anime UNION ALL SELECT status FROM cat_manga)
WHERE status IS NOT NULL AND status <> '' ORDER BY value"""

SOURCE_DOMAIN = f"""WITH {_CATALOG_DOCS}
SELECT DISTINCT source AS value FROM cat_anime WHERE source IS NOT NULL AND source <> '' ORDER BY value"""

PACK_TITLES = f"""WITH {_CATALOG_DOCS}
SELECT 'anime' AS kind, id, {_title_cols()} FROM cat_anime
UNION ALL SELECT 'manga', id, {_title_cols()} FROM cat_manga ORDER BY kind, id"""

_DV, _DP = _date_parts("raw")
NORMALIZE_DATES = f"""WITH {_CATALOG_DOCS},
raw_dates AS (
  SELECT 'anime' AS kind, id, 'start_date' AS field, start_date AS raw FROM cat_anime
  UNION ALL SELECT 'anime', id, 'end_date', end_date FROM cat_anime
  UNION ALL SELECT 'manga', id, 'start_date', start_date FROM cat_manga
  UNION ALL SELECT 'manga', id, 'end_date', end_date FROM cat_manga)
SELECT kind, id, field, raw, {_DV} AS value, {_DP} AS precision
FROM raw_dates WHERE raw IS NOT NULL ORDER BY kind, id, field"""


def _table_common(a: str) -> str:
    return (f"{a}.id, struct_pack(original := {a}.title, en := {a}.alternative_titles.en, "
            f"jp := {a}.alternative_titles.ja) AS title, {a}.main_picture.large AS cover, "
            f"{a}.alternative_titles.synonyms AS alternative_titles, "
            f"{_date_value(a + '.start_date')} AS start_date, {_date_value(a + '.end_date')} AS end_date, "
            f"{a}.synopsis, {a}.nsfw, {_ts(a + '.created_at')} AS created_at, "
            f"{_ts(a + '.updated_at')} AS updated_at, {a}.media_type")


ANIME_TABLE = f"""WITH {_CATALOG_DOCS}
SELECT {_table_common('a')}, a.rating, CAST(NULL AS VARCHAR) AS related_anime, CAST(NULL AS VARCHAR) AS related_manga,
       a.status, a.num_episodes AS episodes, a.start_season.season AS season
FROM cat_anime a ORDER BY id"""

MANGA_TABLE = f"""WITH {_CATALOG_DOCS}
SELECT {_table_common('m')}, m.status, CAST(NULL AS VARCHAR) AS authors, CAST(NULL AS VARCHAR) AS related_anime,
       CAST(NULL AS VARCHAR) AS related_manga, m.num_volumes AS volumes, m.num_chapters AS chapters,
       CAST(NULL AS VARCHAR) AS season
FROM cat_manga m ORDER BY id"""

ANIME_GENRE_BRIDGE = f"WITH {_GENRES} SELECT anime_id, genre_id FROM anime_genre ORDER BY anime_id, genre_id"
MANGA_GENRE_BRIDGE = f"WITH {_GENRES} SELECT manga_id, genre_id FROM manga_genre ORDER BY manga_id, genre_id"
ANIME_STUDIO_BRIDGE = f"WITH {_STUDIOS} SELECT anime_id, studio_id FROM anime_studio ORDER BY anime_id, studio_id"

STATISTICS_TABLE = f"WITH {_STATISTICS} SELECT * FROM statistics ORDER BY id"
ANIME_STATISTICS_BRIDGE = (f"WITH {_STATISTICS} SELECT title_id AS anime_id, id AS statistics_id "
                           f"FROM statistics WHERE endpoint = 'anime' ORDER BY anime_id")
MANGA_STATISTICS_BRIDGE = (f"WITH {_STATISTICS} SELECT title_id AS manga_id, id AS statistics_id "
                           f"FROM statistics WHERE endpoint = 'manga' ORDER BY manga_id")

# ---- reports ----------------------------------------------------------------

ANIME_PER_GENRE = f"""WITH {_GENRES}
SELECT g.id AS genre_id, g.name AS genre_name, count(DISTINCT ag.anime_id) AS anime_count
FROM genre g JOIN anime_genre ag ON g.id = ag.genre_id GROUP BY g.id, g.name ORDER BY anime_count DESC, genre_id"""

MANGA_PER_GENRE = f"""WITH {_GENRES}
SELECT g.id AS genre_id, g.name AS genre_name, count(DISTINCT mg.manga_id) AS manga_count
FROM genre g JOIN manga_genre mg ON g.id = mg.genre_id GROUP BY g.id, g.name ORDER BY manga_count DESC, genre_id"""

ANIME_PER_STUDIO = f"""WITH {_STUDIOS},
counts AS (SELECT studio_id, count(DISTINCT anime_id) AS n FROM anime_studio GROUP BY studio_id)
SELECT s.id AS studio_id, s.name AS studio_name, coalesce(c.n, 0) AS anime_count
FROM studio s LEFT JOIN counts c ON c.studio_id = s.id ORDER BY anime_count DESC, studio_id, studio_name NULLS FIRST"""


def _most_listed(kind: str) -> str:
    return f"""WITH {_CATALOG_DOCS}
SELECT id AS {kind}_id, {_title_cols()}, num_list_users AS users_listed
FROM cat_{kind} ORDER BY users_listed DESC NULLS FIRST, {kind}_id LIMIT 10"""


MOST_LISTED_ANIME = _most_listed("anime")
MOST_LISTED_MANGA = _most_listed("manga")


def _top_mean(kind: str) -> str:
    return f"""WITH {_CATALOG_DOCS}
SELECT id AS {kind}_id, {_title_cols()}, CAST(mean AS DECIMAL(10,4)) AS mean
FROM cat_{kind} WHERE mean IS NOT NULL ORDER BY mean DESC, {kind}_id LIMIT 10"""


HIGHEST_RATED_ANIME = _top_mean("anime")
HIGHEST_RATED_MANGA = _top_mean("manga")
TOP_MEAN_ANIME = _top_mean("anime")
TOP_MEAN_MANGA = _top_mean("manga")

MOST_COMPLETED_ANIME = f"""WITH {_STATISTICS}
SELECT a.id AS anime_id, {_title_cols('a')}, s.completed, s.watching, s.on_hold, s.dropped, s.plan_to_watch
FROM cat_anime a JOIN statistics s ON s.endpoint = 'anime' AND s.title_id = a.id
ORDER BY s.completed DESC NULLS LAST, anime_id LIMIT 10"""


def _longest_running(kind: str) -> str:
    sd, ed = _date_value("start_date"), _date_value("end_date")
    return f"""WITH {_CATALOG_DOCS},
d AS (SELECT id, {_title_cols()}, {sd} AS start_date, {ed} AS end_date FROM cat_{kind})
SELECT id AS {kind}_id, original_title, en_title, jp_title, start_date, end_date,
       datediff('day', start_date, end_date) / 365.25 AS duration_years
FROM d WHERE start_date IS NOT NULL AND end_date IS NOT NULL
ORDER BY duration_years DESC, {kind}_id LIMIT 10"""


LONGEST_RUNNING_ANIME = _longest_running("anime")
LONGEST_RUNNING_MANGA = _longest_running("manga")


def _longest_title(kind: str) -> str:
    return f"""WITH {_CATALOG_DOCS},
t AS (SELECT id, title AS o, alternative_titles.en AS e, alternative_titles.ja AS j FROM cat_{kind}),
l AS (SELECT *, length(o) AS lo, length(e) AS le, length(j) AS lj FROM t),
m AS (SELECT *, CASE WHEN lo IS NULL AND le IS NULL AND lj IS NULL THEN NULL
                     ELSE greatest(coalesce(lo, -1), coalesce(le, -1), coalesce(lj, -1)) END AS mx FROM l)
SELECT id AS {kind}_id,
       CASE WHEN lo = mx THEN o WHEN le = mx THEN e ELSE j END AS title,
       CASE WHEN lo = mx THEN 'original' WHEN le = mx THEN 'en' ELSE 'jp' END AS title_version,
       mx AS max_length
FROM m ORDER BY max_length DESC NULLS FIRST, {kind}_id LIMIT 10"""


LONGEST_TITLE_ANIME = _longest_title("anime")
LONGEST_TITLE_MANGA = _longest_title("manga")

TOP_STUDIOS = f"""WITH {_STUDIOS},
per AS (SELECT s.id AS studio_id, s.name AS studio_name, count(DISTINCT a.id) AS anime_count,
               sum(CAST(a.mean AS DECIMAL(18,4))) AS total, count(a.mean) AS n
        FROM studio s JOIN anime_studio b ON b.studio_id = s.id JOIN cat_anime a ON a.id = b.anime_id
        WHERE a.mean IS NOT NULL GROUP BY s.id, s.name),
w AS (SELECT *, total * anime_count / n AS w FROM per),
bounds AS (SELECT min(w) AS lo, max(w) AS hi FROM w)
SELECT studio_id, studio_name, anime_count, CAST(total AS DOUBLE) / n AS average_mean,
       CASE WHEN hi = lo THEN 1.0 ELSE CAST(w - lo AS DOUBLE) / CAST(hi - lo AS DOUBLE) * 9 + 1 END
         AS normalized_weighted_score
FROM w, bounds ORDER BY normalized_weighted_score DESC, studio_id, studio_name NULLS FIRST LIMIT 10"""

_ADULT = "('Hentai', 'Ecchi', 'Harem', 'Erotica', 'Magical Sex Shift', 'Reverse Harem')"


def _genre_share(kind: str, alias: str) -> str:
    return f"""WITH {_GENRES},
num AS (SELECT count(DISTINCT b.{kind}_id) AS num FROM {kind}_genre b JOIN genre g ON g.id = b.genre_id
        WHERE g.name IN {_ADULT}),
den AS (SELECT count(*) AS den FROM cat_{kind})
SELECT CASE WHEN den > 0 THEN CAST(round(CAST(num AS DECIMAL(38,10)) * 100 / den, 2) AS DECIMAL(5,2)) END AS {alias}
FROM num, den"""


GENRE_SHARE = _genre_share("anime", "hentai_ecchi_percentage")
GENRE_SHARE_MANGA = _genre_share("manga", "genre_percentage")

SEASON_DISTRIBUTION = f"""WITH {_CATALOG_DOCS}
SELECT start_season.season AS season, count(*) AS anime_count FROM cat_anime
WHERE start_season.season IS NOT NULL GROUP BY 1 ORDER BY anime_count DESC, season"""

COMPLETION_RATE_ANIME = f"""WITH {_STATISTICS}
SELECT a.id AS anime_id, a.title AS original_title, s.users_listed, s.completed,
       s.completed / s.users_listed AS completion_rate
FROM cat_anime a JOIN statistics s ON s.endpoint = 'anime' AND s.title_id = a.id
WHERE s.users_listed >= 1000 AND s.completed IS NOT NULL
ORDER BY completion_rate DESC, anime_id LIMIT 10"""

# ---- collection reconciliation ---------------------------------------------------

_KNOWN = """
nf AS (SELECT DISTINCT kind, id FROM notfound_ids),
stored AS (SELECT 'anime' AS kind, id FROM anime_docs UNION SELECT 'manga', id FROM manga_docs),
recov AS (SELECT 'anime' AS kind, id FROM anime_recovered UNION SELECT 'manga', id FROM manga_recovered)"""

RESUME_CURSOR = """SELECT 'anime' AS kind, coalesce(max(id), 0) + 1 AS next_id FROM anime_docs
UNION ALL SELECT 'manga', coalesce(max(id), 0) + 1 FROM manga_docs ORDER BY kind"""

SCRAPE_FRONTIER = f"""WITH {_KNOWN},
starts AS (SELECT 'anime' AS kind, coalesce(max(id), 0) + 1 AS s FROM anime_docs
           UNION ALL SELECT 'manga', coalesce(max(id), 0) + 1 FROM manga_docs),
wanted AS (SELECT st.kind, r.range AS id FROM starts st, range(1, 70001) r WHERE r.range >= st.s)
SELECT kind, id FROM wanted w
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.kind = w.kind AND s.id = w.id)
  AND NOT EXISTS (SELECT 1 FROM nf WHERE nf.kind = w.kind AND nf.id = w.id)
ORDER BY kind, id"""

RETRY_FRONTIER = f"""WITH {_KNOWN},
wanted AS (SELECT k.kind, r.range AS id FROM (VALUES ('anime'), ('manga')) k(kind), range(1, 70001) r)
SELECT kind, id FROM wanted w
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.kind = w.kind AND s.id = w.id)
  AND NOT EXISTS (SELECT 1 FROM recov s WHERE s.kind = w.kind AND s.id = w.id)
  AND NOT EXISTS (SELECT 1 FROM nf WHERE nf.kind = w.kind AND nf.id = w.id)
ORDER BY kind, id"""

_JBODY = "(CASE WHEN json_valid(body) THEN body END)"
_IS_DOC = (f"coalesce(json_type({_JBODY}) = 'OBJECT' "
           f"AND json_type({_JBODY}, '$.id') IN ('UBIGINT', 'BIGINT'), false)")

_LOG = "log AS (SELECT * FROM fetch_log QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1)"

ROUTE_RESPONSES = f"""WITH {_LOG}
SELECT seq, kind, id,
       CASE WHEN http_status = 200 AND {_IS_DOC} THEN 'document'
            WHEN http_status = 200 THEN 'empty'
            WHEN http_status = 404 THEN 'not_found' ELSE 'retry' END AS route
FROM log ORDER BY seq"""


def _round(known: str) -> str:
    return f"""WITH {_KNOWN}, {_LOG},
known AS ({known}),
docs AS (SELECT kind, id, min(seq) AS seq FROM log l WHERE http_status = 200 AND {_IS_DOC}
           AND NOT EXISTS (SELECT 1 FROM known k WHERE k.kind = l.kind AND k.id = l.id)
           AND NOT EXISTS (SELECT 1 FROM nf WHERE nf.kind = l.kind AND nf.id = l.id)
         GROUP BY kind, id),
gone AS (SELECT kind, id, min(seq) AS seq FROM log l WHERE http_status = 404
           AND NOT EXISTS (SELECT 1 FROM nf WHERE nf.kind = l.kind AND nf.id = l.id)
         GROUP BY kind, id)
SELECT kind, id, 'document' AS outcome, seq FROM docs
UNION ALL SELECT kind, id, 'not_found', seq FROM gone ORDER BY kind, id, outcome"""


SCRAPE_ROUND = _round("SELECT kind, id FROM stored")
VALIDATE_ROUND = _round("SELECT kind, id FROM stored UNION SELECT kind, id FROM recov")

INGEST_SUMMARY = f"""WITH r AS ({SCRAPE_ROUND.replace(' ORDER BY kind, id, outcome', '')}),
existing AS (SELECT 'anime' AS kind, count(DISTINCT id) AS existing FROM anime_docs
             UNION ALL SELECT 'manga', count(DISTINCT id) FROM manga_docs),
added AS (SELECT kind, count(*) AS added FROM r WHERE outcome = 'document' GROUP BY kind)
SELECT e.kind, e.existing, coalesce(a.added, 0) AS added, e.existing + coalesce(a.added, 0) AS total
FROM existing e LEFT JOIN added a USING (kind) ORDER BY kind"""

ID_GAP_RANGES = f"""WITH {_KNOWN},
known AS (SELECT kind, id FROM stored UNION SELECT kind, id FROM recov UNION SELECT kind, id FROM nf),
limits AS (SELECT kind, max(id) AS lim FROM known GROUP BY kind),
pts AS (SELECT k.kind, k.id FROM known k JOIN limits l USING (kind) WHERE k.id BETWEEN 1 AND l.lim
        UNION SELECT kind, 0 FROM limits UNION SELECT kind, lim + 1 FROM limits),
nxt AS (SELECT kind, id, lead(id) OVER (PARTITION BY kind ORDER BY id) AS nx FROM pts)
SELECT kind, id + 1 AS first_id, nx - 1 AS last_id, nx - 1 - id AS n_ids
FROM nxt WHERE nx > id + 1 ORDER BY kind, first_id"""

NOTFOUND_LIST = "SELECT kind, id, count(*) AS times FROM notfound_ids GROUP BY kind, id ORDER BY kind, id"

FETCH_OUTCOME_BY_DAY = f"""WITH {_LOG}
SELECT CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day, kind, http_status,
       count(*) AS responses, count(DISTINCT id) AS ids
FROM log GROUP BY ALL ORDER BY day, kind, http_status"""

FETCH_RETRY_BACKLOG = f"""WITH {_KNOWN}, {_LOG},
latest AS (SELECT kind, id, http_status AS last_status, fetched_at AS last_fetched_at FROM log
           QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY fetched_at DESC, seq DESC) = 1),
fails AS (SELECT kind, id, count(*) FILTER (WHERE http_status NOT IN (200, 404)) AS failures FROM log GROUP BY kind, id)
SELECT l.kind, l.id, f.failures, l.last_status, CAST(l.last_fetched_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_fetched_at
FROM latest l JOIN fails f USING (kind, id)
WHERE l.last_status NOT IN (200, 404)
  AND NOT EXISTS (SELECT 1 FROM stored s WHERE s.kind = l.kind AND s.id = l.id)
  AND NOT EXISTS (SELECT 1 FROM nf WHERE nf.kind = l.kind AND nf.id = l.id)
ORDER BY kind, id"""

PARSE_FETCHED_DOCUMENTS = f"""WITH {_LOG},
ok AS (SELECT seq, kind, id, {_IS_DOC} AS parsed FROM log WHERE http_status = 200),
docs AS (SELECT ok.*, CASE WHEN parsed THEN l.body END AS doc FROM ok JOIN log l USING (seq))
SELECT seq, kind, id, parsed,
       CAST(json_extract(doc, '$.id') AS BIGINT) AS body_id,
       json_extract_string(doc, '$.title') AS title,
       CASE WHEN json_type(doc, '$.genres') = 'ARRAY' THEN CAST(json_array_length(doc, '$.genres') AS INTEGER) END AS n_genres
FROM docs ORDER BY seq"""

CLEAN_MERGE = """WITH both_ AS (
  SELECT 'anime' AS kind, id, 0 AS prio, 'store' AS origin, file_pos, title FROM anime_docs
  UNION ALL SELECT 'anime', id, 1, 'recovered', file_pos, title FROM anime_recovered
  UNION ALL SELECT 'manga', id, 0, 'store', file_pos, title FROM manga_docs
  UNION ALL SELECT 'manga', id, 1, 'recovered', file_pos, title FROM manga_recovered)
SELECT kind, id, origin, file_pos, title FROM both_
QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY prio, file_pos) = 1 ORDER BY kind, id"""

EXPORT_DOCUMENTS = """SELECT 'anime' AS kind, id, file_pos FROM anime_docs
UNION ALL SELECT 'manga', id, file_pos FROM manga_docs ORDER BY kind, file_pos"""

DUPLICATE_TITLES_ACROSS_IDS = f"""WITH {_CATALOG_DOCS},
keyed AS (SELECT 'anime' AS kind, id, lower(regexp_replace(title, '^\\s+|\\s+$', '', 'g')) AS k FROM cat_anime
          UNION ALL SELECT 'manga', id, lower(regexp_replace(title, '^\\s+|\\s+$', '', 'g')) FROM cat_manga)
SELECT kind, k AS title_key, list_sort(list(DISTINCT id)) AS ids, count(DISTINCT id) AS n
FROM keyed WHERE k IS NOT NULL AND k <> '' GROUP BY kind, k HAVING count(DISTINCT id) >= 2
ORDER BY kind, title_key"""

DOMAIN_VIOLATIONS = f"""WITH {_CATALOG_DOCS},
media AS (SELECT media_type AS v FROM cat_anime UNION SELECT media_type FROM cat_manga),
stat AS (SELECT status AS v FROM cat_anime UNION SELECT status FROM cat_manga),
rat AS (SELECT rating AS v FROM cat_anime),
v AS (
  SELECT 'anime' AS table_name, 'nsfw' AS column_name, id, nsfw AS value FROM cat_anime
    WHERE nsfw IS NOT NULL AND nsfw NOT IN ('white', 'gray', 'black')
  UNION ALL SELECT 'manga', 'nsfw', id, nsfw FROM cat_manga WHERE nsfw IS NOT NULL AND nsfw NOT IN ('white', 'gray', 'black')
  UNION ALL SELECT 'anime', 'season', id, start_season.season FROM cat_anime
    WHERE start_season.season IS NOT NULL AND start_season.season NOT IN ('winter', 'spring', 'summer', 'fall')
  UNION ALL SELECT 'anime', 'media_type', id, media_type FROM cat_anime
    WHERE media_type IS NOT NULL AND media_type NOT IN (SELECT v FROM media WHERE v IS NOT NULL AND v <> '')
  UNION ALL SELECT 'manga', 'media_type', id, media_type FROM cat_manga
    WHERE media_type IS NOT NULL AND media_type NOT IN (SELECT v FROM media WHERE v IS NOT NULL AND v <> '')
  UNION ALL SELECT 'anime', 'status', id, status FROM cat_anime
    WHERE status IS NOT NULL AND status NOT IN (SELECT v FROM stat WHERE v IS NOT NULL AND v <> '')
  UNION ALL SELECT 'manga', 'status', id, status FROM cat_manga
    WHERE status IS NOT NULL AND status NOT IN (SELECT v FROM stat WHERE v IS NOT NULL AND v <> '')
  UNION ALL SELECT 'anime', 'rating', id, rating FROM cat_anime
    WHERE rating IS NOT NULL AND rating NOT IN (SELECT v FROM rat WHERE v IS NOT NULL AND v <> ''))
SELECT * FROM v ORDER BY table_name, column_name, id"""

_CATALOG_ALL = _GENRES + """,
studio AS (SELECT DISTINCT s.id AS id, s.name AS name FROM (SELECT unnest(studios) AS s FROM cat_anime) WHERE s.id IS NOT NULL),
anime_studio AS (SELECT DISTINCT id AS anime_id, s.id AS studio_id FROM (SELECT id, unnest(studios) AS s FROM cat_anime) WHERE s.id IS NOT NULL),
statistics AS (SELECT row_number() OVER (ORDER BY k, title_id) AS id, endpoint, title_id
               FROM (SELECT 0 AS k, 'anime' AS endpoint, id AS title_id FROM cat_anime
                     UNION ALL SELECT 1, 'manga', id FROM cat_manga))"""

KEY_VIOLATIONS = f"""WITH {_CATALOG_ALL},
pk AS (SELECT 'anime' AS t, id AS k FROM cat_anime UNION ALL SELECT 'manga', id FROM cat_manga
       UNION ALL SELECT 'genre', id FROM genre UNION ALL SELECT 'studio', id FROM studio
       UNION ALL SELECT 'statistics', id FROM statistics),
fk AS (SELECT 'anime_genre' AS t, anime_id AS k, 'anime' AS p FROM anime_genre
       UNION ALL SELECT 'anime_genre', genre_id, 'genre' FROM anime_genre
       UNION ALL SELECT 'manga_genre', manga_id, 'manga' FROM manga_genre
       UNION ALL SELECT 'manga_genre', genre_id, 'genre' FROM manga_genre
       UNION ALL SELECT 'anime_studio', anime_id, 'anime' FROM anime_studio
       UNION ALL SELECT 'anime_studio', studio_id, 'studio' FROM anime_studio
       UNION ALL SELECT 'anime_statistics', title_id, 'anime' FROM statistics WHERE endpoint = 'anime'
       UNION ALL SELECT 'anime_statistics', id, 'statistics' FROM statistics WHERE endpoint = 'anime'
       UNION ALL SELECT 'manga_statistics', title_id, 'manga' FROM statistics WHERE endpoint = 'manga'
       UNION ALL SELECT 'manga_statistics', id, 'statistics' FROM statistics WHERE endpoint = 'manga')
SELECT t AS table_name, k AS key_value, 'duplicate' AS problem, count(*) AS n FROM pk WHERE k IS NOT NULL
  GROUP BY t, k HAVING count(*) > 1
UNION ALL SELECT t, NULL, 'null', count(*) FROM pk WHERE k IS NULL GROUP BY t
UNION ALL SELECT f.t, f.k, 'orphan', count(*) FROM fk f
  WHERE NOT EXISTS (SELECT 1 FROM pk WHERE pk.t = f.p AND pk.k = f.k) GROUP BY f.t, f.k
ORDER BY table_name, key_value, problem"""

CATALOG_BUILD = f"""WITH {_CATALOG_ALL}
SELECT 'anime' AS table_name, (SELECT count(*) FROM cat_anime) AS row_count
UNION ALL SELECT 'manga', (SELECT count(*) FROM cat_manga)
UNION ALL SELECT 'genre', (SELECT count(*) FROM genre)
UNION ALL SELECT 'studio', (SELECT count(*) FROM studio)
UNION ALL SELECT 'statistics', (SELECT count(*) FROM statistics)
UNION ALL SELECT 'anime_genre', (SELECT count(*) FROM anime_genre)
UNION ALL SELECT 'manga_genre', (SELECT count(*) FROM manga_genre)
UNION ALL SELECT 'anime_studio', (SELECT count(*) FROM anime_studio)
UNION ALL SELECT 'anime_statistics', (SELECT count(*) FROM statistics WHERE endpoint = 'anime')
UNION ALL SELECT 'manga_statistics', (SELECT count(*) FROM statistics WHERE endpoint = 'manga')"""


def _conflict_fields(kind: str) -> list[str]:
    from mediaseam.schemas import document_schema
    return sorted(f.name for f in document_schema(kind).fields if f.name not in ("id", "file_pos"))


def _conflicts(kind: str) -> str:
    diffs = ", ".join(f"CASE WHEN s.{c} IS DISTINCT FROM r.{c} THEN '{c}' END" for c in _conflict_fields(kind))
    return f"""SELECT '{kind}' AS kind, s.id, s.updated_at AS store_updated_at, r.updated_at AS recovered_updated_at,
       list_filter([{diffs}], lambda x: x IS NOT NULL) AS changed
FROM (SELECT * FROM {kind}_docs QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_pos) = 1) s
JOIN (SELECT * FROM {kind}_recovered QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_pos) = 1) r
  ON r.id = s.id"""


STORE_RECOVERY_CONFLICTS = f"{_conflicts('anime')} UNION ALL {_conflicts('manga')} ORDER BY kind, id"


def _profile(table: str, kind: str) -> str:
    from pyspark.sql import types as T
    from mediaseam.schemas import document_schema
    parts = []
    for f in document_schema(kind).fields:
        if f.name in ("id", "file_pos"):
            continue
        if isinstance(f.dataType, T.StringType):
            empty = f"count(*) FILTER (WHERE {f.name} = '')"
        elif isinstance(f.dataType, T.ArrayType):
            empty = f"count(*) FILTER (WHERE len({f.name}) = 0)"
        else:
            empty = "0"
        parts.append(f"SELECT '{table}' AS table_name, '{f.name}' AS field, count(*) AS n_rows, "
                     f"count(*) FILTER (WHERE {f.name} IS NULL) AS n_null, {empty} AS n_empty FROM {table}")
    return " UNION ALL ".join(parts)


DOCUMENT_PROFILE = (" UNION ALL ".join(_profile(t, k) for t, k in (
    ("anime_docs", "anime"), ("anime_recovered", "anime"), ("manga_docs", "manga"),
    ("manga_recovered", "manga"))) + " ORDER BY table_name, field")

# ---- catalog analytics ----------------------------------------------------------

_NAMES_BOTH = _CATALOG_ALL + """,
names AS (SELECT 'anime' AS kind, id, name FROM anime_names UNION ALL SELECT 'manga', id, name FROM manga_names)"""

GENRE_COOCCURRENCE = f"""WITH {_NAMES_BOTH}
SELECT a.kind, a.name AS genre_a, b.name AS genre_b, count(*) AS titles
FROM names a JOIN names b ON a.kind = b.kind AND a.id = b.id AND a.name < b.name
GROUP BY ALL ORDER BY kind, genre_a, genre_b"""

STUDIO_GENRE_PROFILE = f"""WITH {_CATALOG_ALL},
totals AS (SELECT studio_id, count(DISTINCT anime_id) AS total FROM anime_studio GROUP BY studio_id)
SELECT s.studio_id, n.name AS genre_name, count(DISTINCT s.anime_id) AS anime_count,
       count(DISTINCT s.anime_id) / t.total AS share
FROM anime_studio s JOIN anime_names n ON n.id = s.anime_id JOIN totals t ON t.studio_id = s.studio_id
GROUP BY s.studio_id, n.name, t.total ORDER BY studio_id, genre_name"""


def _trend(kind: str) -> str:
    return f"""SELECT '{kind}' AS kind, year({_date_value('start_date')}) AS year, media_type, count(*) AS titles,
       count(mean) AS scored, avg(mean) AS avg_mean
FROM cat_{kind} WHERE {_date_value('start_date')} IS NOT NULL GROUP BY ALL"""


YEARLY_TITLE_TREND = (f"WITH {_CATALOG_DOCS} {_trend('anime')} UNION ALL {_trend('manga')} "
                      "ORDER BY kind, year, media_type")

MOST_LISTED_PER_SEASON = f"""WITH {_CATALOG_DOCS},
r AS (SELECT start_season.year AS year, start_season.season AS season,
             row_number() OVER (PARTITION BY start_season.year, start_season.season
                                ORDER BY num_list_users DESC NULLS LAST, id) AS position,
             id AS anime_id, title AS original_title, num_list_users AS users_listed
      FROM cat_anime WHERE start_season.year IS NOT NULL AND start_season.season IS NOT NULL)
SELECT * FROM r WHERE position <= 3 ORDER BY year, season, position"""

SIMILAR_TITLES_BY_GENRE = f"""WITH {_GENRES},
sets AS (SELECT id, list_sort(list(name)) AS g FROM anime_names GROUP BY id),
pairs AS (SELECT a.id AS anime_id, b.id AS other_id,
                 len(list_intersect(a.g, b.g)) / len(list_distinct(list_concat(a.g, b.g))) AS jaccard
          FROM sets a JOIN sets b ON a.id <> b.id),
ranked AS (SELECT anime_id, row_number() OVER (PARTITION BY anime_id ORDER BY jaccard DESC, other_id) AS position,
                  other_id, jaccard FROM pairs WHERE jaccard > 0)
SELECT * FROM ranked WHERE position <= 5 ORDER BY anime_id, position"""

STUDIO_COPRODUCTION_COMPONENTS = f"""WITH RECURSIVE {_STUDIOS},
edges AS (SELECT DISTINCT a.studio_id AS src, b.studio_id AS dst
          FROM anime_studio a JOIN anime_studio b ON a.anime_id = b.anime_id),
reach(src, dst) AS (SELECT src, dst FROM edges UNION SELECT r.src, e.dst FROM reach r JOIN edges e ON e.src = r.dst),
comp AS (SELECT src AS studio_id, min(dst) AS component_id FROM reach GROUP BY src)
SELECT studio_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size
FROM comp ORDER BY studio_id"""

# ---- seasonal listings -------------------------------------------------------------

_WALK = """pg AS (SELECT * FROM season_pages QUALIFY row_number() OVER (PARTITION BY crawl_id, page_no ORDER BY fetched_at) = 1),
flags AS (SELECT *, coalesce(http_status = 200 AND json_valid(body), false) AS ok,
                 (CASE WHEN json_valid(body) THEN json_extract_string(body, '$.paging.next') END) IS NOT NULL AS has_next,
                 row_number() OVER (PARTITION BY crawl_id ORDER BY page_no) - 1 AS rn
          FROM pg),
walked AS (SELECT *, ok AND page_no = rn AND coalesce(sum(CASE WHEN ok AND has_next THEN 0 ELSE 1 END)
                  OVER (PARTITION BY crawl_id ORDER BY page_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) = 0
                  AS included FROM flags),
entries AS (SELECT crawl_id, year, season, page_no, fetched_at, body,
                   unnest(range(CAST(json_array_length(body, '$.data') AS BIGINT))) AS position
            FROM walked WHERE included)"""

SEASON_LISTING_FLATTEN = f"""WITH {_WALK}
SELECT crawl_id, year, season, page_no, CAST(position AS INTEGER) AS position,
       CAST(json_extract(body, '$.data[' || position || '].node.id') AS BIGINT) AS anime_id,
       json_extract_string(body, '$.data[' || position || '].node.title') AS title
FROM entries ORDER BY crawl_id, page_no, position"""

SEASON_LISTING_LATEST = f"""WITH {_WALK},
per AS (SELECT crawl_id, max(year) FILTER (WHERE page_no = 0) AS year, max(season) FILTER (WHERE page_no = 0) AS season,
               max(fetched_at) FILTER (WHERE page_no = 0) AS crawled_at,
               CAST(count(*) FILTER (WHERE included) AS INTEGER) AS n_pages,
               CAST(coalesce(sum(json_array_length(body, '$.data')) FILTER (WHERE included), 0) AS BIGINT) AS n_entries,
               bool_or(included AND NOT has_next) AS complete
        FROM walked GROUP BY crawl_id)
SELECT year, season, crawl_id, CAST(crawled_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS crawled_at, n_pages, n_entries
FROM per WHERE complete
QUALIFY row_number() OVER (PARTITION BY year, season ORDER BY crawled_at DESC, crawl_id DESC) = 1
ORDER BY year, season"""

SEASON_LISTING_UNFETCHED = f"""WITH {_WALK},
listed AS (SELECT crawl_id, fetched_at, CAST(json_extract(body, '$.data[' || position || '].node.id') AS BIGINT) AS anime_id
           FROM entries)
SELECT anime_id, count(DISTINCT crawl_id) AS n_crawls, CAST(min(fetched_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS first_listed_at
FROM listed l WHERE anime_id IS NOT NULL
  AND anime_id NOT IN (SELECT id FROM anime_docs UNION SELECT id FROM anime_recovered
                       UNION SELECT id FROM notfound_ids WHERE kind = 'anime')
GROUP BY anime_id ORDER BY anime_id"""

# ---- streams (their final state after the whole log) ---------------------------------

STREAM_FETCH_ROUTING = SCRAPE_ROUND

STREAM_FETCH_STATUS_WINDOWS = f"""WITH {_LOG}
SELECT CAST(date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AS TIMESTAMP) AS window_start, kind, http_status,
       count(*) AS responses, count(DISTINCT id) AS ids
FROM log GROUP BY ALL ORDER BY window_start, kind, http_status"""

STREAM_RATE_LIMIT_STREAKS = f"""WITH {_LOG},
f AS (SELECT seq, kind, id, http_status, fetched_at AT TIME ZONE 'UTC' AS ts FROM log WHERE http_status NOT IN (200, 404)),
o AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 1 HOUR THEN 1 ELSE 0 END AS opens
      FROM f WINDOW w AS (PARTITION BY kind, id ORDER BY ts, seq)),
g AS (SELECT *, sum(opens) OVER (PARTITION BY kind, id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT kind, id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS failures,
       list_sort(list(DISTINCT http_status)) AS statuses
FROM g GROUP BY kind, id, sid ORDER BY kind, id, session_start"""

# ---- catalog cleaning ---------------------------------------------------------------

GENRE_NAME_VARIANTS = f"""WITH {_NAMES_BOTH},
per AS (SELECT name, count(*) AS titles FROM names GROUP BY name),
keyed AS (SELECT *, lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) AS name_key FROM per)
SELECT name_key, list_sort(list(struct_pack(name := name, titles := titles))) AS variants, sum(titles) AS titles
FROM keyed GROUP BY name_key HAVING count(*) > 1 ORDER BY name_key"""

STUDIO_NAME_CONFLICTS = f"""WITH {_CATALOG_DOCS},
listed AS (SELECT DISTINCT id AS anime_id, s.id AS studio_id, s.name AS name
           FROM (SELECT id, unnest(studios) AS s FROM cat_anime) WHERE s.id IS NOT NULL),
per AS (SELECT studio_id, name, count(DISTINCT anime_id) AS titles FROM listed GROUP BY studio_id, name)
SELECT studio_id, list_sort(list(struct_pack(name := name, titles := titles))) AS names
FROM per GROUP BY studio_id HAVING count(*) > 1 ORDER BY studio_id"""

CASCADE_DELETE = f"""WITH {_CATALOG_ALL},
gone AS (SELECT DISTINCT id FROM ({DOMAIN_VIOLATIONS.replace(' ORDER BY table_name, column_name, id', '')})
         WHERE table_name = 'anime'),
stat_anime AS (SELECT title_id AS anime_id FROM statistics WHERE endpoint = 'anime'),
c(table_name, rows_before, rows_after) AS (
  SELECT 'anime', (SELECT count(*) FROM cat_anime), (SELECT count(*) FROM cat_anime WHERE id NOT IN (SELECT id FROM gone))
  UNION ALL SELECT 'manga', (SELECT count(*) FROM cat_manga), (SELECT count(*) FROM cat_manga)
  UNION ALL SELECT 'genre', (SELECT count(*) FROM genre), (SELECT count(*) FROM genre)
  UNION ALL SELECT 'studio', (SELECT count(*) FROM studio), (SELECT count(*) FROM studio)
  UNION ALL SELECT 'statistics', (SELECT count(*) FROM statistics), (SELECT count(*) FROM statistics)
  UNION ALL SELECT 'anime_genre', (SELECT count(*) FROM anime_genre),
                   (SELECT count(*) FROM anime_genre WHERE anime_id NOT IN (SELECT id FROM gone))
  UNION ALL SELECT 'manga_genre', (SELECT count(*) FROM manga_genre), (SELECT count(*) FROM manga_genre)
  UNION ALL SELECT 'anime_studio', (SELECT count(*) FROM anime_studio),
                   (SELECT count(*) FROM anime_studio WHERE anime_id NOT IN (SELECT id FROM gone))
  UNION ALL SELECT 'anime_statistics', (SELECT count(*) FROM stat_anime),
                   (SELECT count(*) FROM stat_anime WHERE anime_id NOT IN (SELECT id FROM gone))
  UNION ALL SELECT 'manga_statistics', (SELECT count(*) FROM statistics WHERE endpoint = 'manga'),
                   (SELECT count(*) FROM statistics WHERE endpoint = 'manga'))
SELECT * FROM c ORDER BY table_name"""

_PLACED = """(SELECT kind, id, num_list_users AS users, rank() OVER (PARTITION BY kind ORDER BY num_list_users DESC) AS position
 FROM (SELECT 'anime' AS kind, id, num_list_users, file_pos FROM anime_{0} UNION ALL
       SELECT 'manga', id, num_list_users, file_pos FROM manga_{0}) t
 WHERE num_list_users IS NOT NULL AND file_pos = (SELECT min(file_pos) FROM
   (SELECT 'anime' AS kind, id, file_pos FROM anime_{0} UNION ALL SELECT 'manga', id, file_pos FROM manga_{0}) f
   WHERE f.kind = t.kind AND f.id = t.id))"""

CHART_MOVEMENT = f"""SELECT kind, id, o.position AS old_position, n.position AS new_position,
       o.position - n.position AS places_gained, CAST(n.users AS BIGINT) - o.users AS users_gained
FROM {_PLACED.format('earlier')} o FULL JOIN {_PLACED.format('docs')} n USING (kind, id)"""

AUTHOR_CREDITS = f"""WITH {_CATALOG_DOCS},
credit AS (SELECT id, mean, unnest(authors) AS a FROM cat_manga),
work AS (SELECT DISTINCT a.id AS author_id, id, mean FROM credit WHERE a.id IS NOT NULL)
SELECT author_id, first_name, last_name, count(*) AS manga_count, count(mean) AS scored, avg(mean) AS average_mean
FROM (SELECT DISTINCT a.id AS author_id, a.first_name AS first_name, a.last_name AS last_name FROM credit WHERE a.id IS NOT NULL)
JOIN work USING (author_id) GROUP BY ALL"""

GENRE_SYNOPSIS_TERMS = f"""WITH {_CATALOG_DOCS},
title AS (SELECT row_number() OVER () AS t, * FROM (SELECT synopsis, genres FROM cat_anime UNION ALL SELECT synopsis, genres FROM cat_manga)),
word AS (SELECT DISTINCT t, lower(w) AS term FROM (SELECT t, unnest(regexp_extract_all(synopsis, '[\\p{{L}}\\p{{M}}\\p{{N}}]+')) AS w FROM title)),
tagged AS (SELECT DISTINCT t, g.name AS genre FROM (SELECT t, unnest(genres) AS g FROM title) WHERE g.name IS NOT NULL),
size AS (SELECT genre, count(*) AS n, (SELECT count(*) FROM title) - count(*) AS m FROM tagged GROUP BY genre),
everywhere AS (SELECT term, count(*) AS a FROM word GROUP BY term),
inside AS (SELECT genre, term, count(*) AS c FROM word JOIN tagged USING (t) GROUP BY ALL)
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY c::HUGEINT * greatest(m, 1) - (a - c)::HUGEINT * n DESC, term) AS position,
       term, c, c / n, CASE WHEN m = 0 THEN 0 ELSE (a - c) / m END
FROM inside JOIN everywhere USING (term) JOIN size USING (genre)
WHERE c::HUGEINT * greatest(m, 1) > (a - c)::HUGEINT * n QUALIFY position <= 20"""


def _entries(state: str) -> str:
    def first(kind: str) -> str:
        return f"(SELECT * FROM {kind}_{state} QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_pos) = 1)"
    return f"""SELECT report, entry, count(DISTINCT id) AS n FROM (
 SELECT 'anime_per_genre' AS report, id, unnest(genres).name AS entry FROM {first('anime')} UNION ALL
 SELECT 'manga_per_genre', id, unnest(genres).name FROM {first('manga')} UNION ALL
 SELECT 'anime_per_studio', id, unnest(studios).id::VARCHAR FROM {first('anime')} UNION ALL
 SELECT 'season_distribution', id, start_season.season FROM {first('anime')}) WHERE entry IS NOT NULL GROUP BY ALL"""


# Both states counted in full.
REPORT_COUNTS = f"""SELECT report, entry, coalesce(o.n, 0) AS old_count, coalesce(n.n, 0) AS new_count
FROM ({_entries('earlier')}) o FULL JOIN ({_entries('docs')}) n USING (report, entry)"""

# ---- title histories ----------------------------------------------------------------

_NAMED_LIST = '[{"id":"BIGINT","name":"VARCHAR"}]'
# Document fields and their types as DuckDB reads them from JSON.
_COMMON_JSON = {
    "title": '"VARCHAR"', "main_picture": '{"medium":"VARCHAR","large":"VARCHAR"}',
    "alternative_titles": '{"synonyms":["VARCHAR"],"en":"VARCHAR","ja":"VARCHAR"}',
    "start_date": '"VARCHAR"', "end_date": '"VARCHAR"', "synopsis": '"VARCHAR"', "mean": '"DOUBLE"', "rank": '"INTEGER"',
    "popularity": '"INTEGER"', "num_list_users": '"INTEGER"', "num_scoring_users": '"INTEGER"', "nsfw": '"VARCHAR"',
    "created_at": '"VARCHAR"', "updated_at": '"VARCHAR"', "media_type": '"VARCHAR"', "status": '"VARCHAR"', "genres": _NAMED_LIST}
_ANIME_JSON = _COMMON_JSON | {
    "num_episodes": '"INTEGER"', "start_season": '{"year":"INTEGER","season":"VARCHAR"}', "rating": '"VARCHAR"', "source": '"VARCHAR"',
    "average_episode_duration": '"INTEGER"', "broadcast": '{"day_of_the_week":"VARCHAR","start_time":"VARCHAR"}', "studios": _NAMED_LIST,
    "statistics": '{"status":{"watching":"VARCHAR","completed":"VARCHAR","on_hold":"VARCHAR","dropped":"VARCHAR",'
                  '"plan_to_watch":"VARCHAR"},"num_list_users":"INTEGER"}'}
_MANGA_JSON = _COMMON_JSON | {
    "num_volumes": '"INTEGER"', "num_chapters": '"INTEGER"',
    "authors": '[{"id":"BIGINT","first_name":"VARCHAR","last_name":"VARCHAR","role":"VARCHAR"}]'}


def _versions(kind: str, fields: dict[str, str]) -> str:
    """Tables ``{kind}_copies`` and ``{kind}_versions``: one row per title and update time."""
    names = ", ".join(fields)
    shape = "{" + ",".join(f'"{n}":{t}' for n, t in fields.items()) + "}"
    stores = " UNION ALL ".join(f"SELECT id, {i} AS no, '{label}' AS origin, file_pos AS pos, {names} FROM {kind}_{table}"
                                for i, (label, table) in enumerate((("earlier", "earlier"), ("store", "docs"), ("recovered", "recovered"))))
    return f"""{kind}_answers AS (SELECT id, seq, from_json(body, '{shape}') AS d FROM fetch_log
                  WHERE kind = '{kind}' AND http_status = 200 AND {_IS_DOC}),
{kind}_copies AS ({stores} UNION ALL SELECT id, 3, 'response', seq, {", ".join(f"d.{n}" for n in fields)} FROM {kind}_answers),
{kind}_versions AS (SELECT *, {_ts("updated_at")} AS valid_from FROM {kind}_copies WHERE {_ts("updated_at")} IS NOT NULL
                    QUALIFY row_number() OVER (PARTITION BY id, valid_from ORDER BY no, pos) = 1)"""


def _history(kind: str, fields: dict[str, str]) -> str:
    changed = ", ".join(f"CASE WHEN {n} IS DISTINCT FROM lag({n}) OVER w THEN '{n}' END" for n in sorted(fields) if n != "updated_at")
    return f"""SELECT '{kind}' AS kind, id, valid_from, lead(valid_from) OVER w AS valid_to, origin AS source,
       CASE WHEN lag(valid_from) OVER w IS NOT NULL THEN list_filter([{changed}], lambda x: x IS NOT NULL) END AS changed
FROM {kind}_versions WINDOW w AS (PARTITION BY id ORDER BY valid_from)"""


TITLE_HISTORY = f"""WITH {_versions("anime", _ANIME_JSON)},
{_versions("manga", _MANGA_JSON)}
{_history("anime", _ANIME_JSON)} UNION ALL {_history("manga", _MANGA_JSON)} ORDER BY kind, id, valid_from"""

SEASON_LISTING_AS_OF = f"""WITH {_WALK}, {_versions("anime", _ANIME_JSON)},
listed AS (SELECT crawl_id, page_no, CAST(position AS INTEGER) AS position, CAST(fetched_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS fetched_at,
                  CAST(json_extract(body, '$.data[' || position || '].node.id') AS BIGINT) AS anime_id FROM entries)
SELECT crawl_id, page_no, position, anime_id, valid_from, status, mean, num_list_users
FROM listed LEFT JOIN anime_versions v ON v.id = anime_id AND v.valid_from <= fetched_at
QUALIFY row_number() OVER (PARTITION BY crawl_id, page_no, position ORDER BY valid_from DESC NULLS LAST) = 1
ORDER BY crawl_id, page_no, position"""

STREAM_FETCH_OUTAGES = f"""WITH {_LOG},
r AS (SELECT kind, id, seq, http_status, CAST(fetched_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS ts, http_status NOT IN (200, 404) AS failed FROM log),
g AS (SELECT *, count(*) FILTER (WHERE NOT failed) OVER (PARTITION BY kind, id ORDER BY ts DESC, seq DESC) AS answers_left FROM r)
SELECT kind, id, arg_min(seq, (ts, seq)) FILTER (WHERE failed) AS first_seq, min(ts) FILTER (WHERE failed) AS failed_at,
       count(*) FILTER (WHERE failed) AS failures, max(ts) FILTER (WHERE NOT failed) AS answered_at,
       max(http_status) FILTER (WHERE NOT failed) AS answer_status
FROM g GROUP BY kind, id, answers_left HAVING count(*) FILTER (WHERE failed) > 0 ORDER BY kind, id, first_seq"""


def _names(kind: str) -> str:
    return f"""{kind}_title_names AS (SELECT DISTINCT id, lower(regexp_replace(n, '^\\s+|\\s+$', '', 'g')) AS name FROM (
  SELECT id, unnest([title, alternative_titles.en, alternative_titles.ja]) AS n FROM cat_{kind}
  UNION ALL SELECT id, unnest(alternative_titles.synonyms) FROM cat_{kind}) WHERE trim(n, E' \\t\\n\\r') <> '')"""


ANIME_MANGA_LINKS = f"""WITH {_CATALOG_DOCS}, {_names("anime")}, {_names("manga")},
pairs AS (SELECT a.id AS anime_id, m.id AS manga_id, count(*) AS shared
          FROM anime_title_names a JOIN manga_title_names m USING (name) GROUP BY ALL),
best AS (SELECT * FROM pairs QUALIFY shared = max(shared) OVER (PARTITION BY anime_id))
SELECT anime_id, CASE WHEN count(*) = 1 THEN min(manga_id) END AS manga_id, CAST(shared AS INTEGER) AS shared_names, count(*) AS candidates
FROM best GROUP BY anime_id, shared ORDER BY anime_id"""
