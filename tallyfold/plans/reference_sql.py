"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each statement reads the raw tables as views under their own names and
restates a job's rules independently of the Spark code, so tests can compare
the two.  Building blocks are common table expressions for the valid
examples of each raw table.
"""

# Valid wine-style examples: strip one CR and spaces, split at commas and
# single spaces, exactly 12 finite plain decimals, one row per line.
_NUMBER = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'"


def _labeled_cte(table: str) -> str:
    return f"""
lines_{table} AS (SELECT DISTINCT file_name, line_no, line FROM {table}),
tok_{table} AS (
  SELECT file_name, line_no, line,
         regexp_split_to_array(trim(regexp_replace(line, '\\r$', '')), '[, ]') AS tok
  FROM lines_{table}),
ok_{table} AS (
  SELECT *, (len(tok) = 12 AND len(list_filter(tok, lambda t: NOT (regexp_full_match(t, {_NUMBER})
             AND isfinite(TRY_CAST(t AS DOUBLE))))) = 0) AS ok
  FROM tok_{table}),
ex_{table} AS (
  SELECT file_name, line_no, CAST(tok[1] AS DOUBLE) AS label,
         list_transform(tok[2:12], lambda t: CAST(t AS DOUBLE)) AS features
  FROM ok_{table} WHERE ok)"""


WINE_CTE = _labeled_cte("wine_lines")
QUALITY_CTE = _labeled_cte("wine_quality_lines")

VALID_WINE_EXAMPLES_SQL = f"WITH {WINE_CTE}\nSELECT * FROM ex_wine_lines"
VALID_QUALITY_EXAMPLES_SQL = f"WITH {QUALITY_CTE}\nSELECT * FROM ex_wine_quality_lines"

_RULE = f"""WITH {WINE_CTE},
scored AS (SELECT file_name, line_no, label,
                  CASE WHEN features[11] >= 10.5 THEN 1.0 ELSE 0.0 END AS prediction
           FROM ex_wine_lines)"""

RULE_CONFUSION_MATRIX_SQL = f"""{_RULE},
cells AS (SELECT l AS label, p AS prediction FROM (VALUES (0.0), (1.0)) a(l), (VALUES (0.0), (1.0)) b(p))
SELECT c.label, c.prediction, CAST(count(s.label) AS BIGINT) AS n
FROM cells c LEFT JOIN scored s ON s.label = c.label AND s.prediction = c.prediction
GROUP BY c.label, c.prediction"""

RULE_ERROR_RATE_SQL = f"""{_RULE}
SELECT CAST(count(*) AS BIGINT) AS n,
       CAST(coalesce(sum(CASE WHEN prediction <> label THEN 1 ELSE 0 END), 0) AS BIGINT) AS errors,
       CASE WHEN count(*) = 0 THEN NULL ELSE avg(CASE WHEN prediction <> label THEN 1.0 ELSE 0.0 END) END AS error_rate,
       CASE WHEN count(*) = 0 THEN NULL ELSE 1.0 - avg(CASE WHEN prediction <> label THEN 1.0 ELSE 0.0 END) END AS accuracy
FROM scored"""

RULE_OVERALL_PRECISION_RECALL_SQL = f"""{_RULE}
SELECT avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS precision,
       avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS recall
FROM scored"""

RULE_CLASS_PRECISION_RECALL_SQL = f"""{_RULE},
classes AS (SELECT c AS class FROM (VALUES (0.0), (1.0)) t(c)),
per AS (
  SELECT class,
    CAST(coalesce(sum(CASE WHEN label = class AND prediction = class THEN 1 ELSE 0 END), 0) AS BIGINT) AS tp,
    CAST(coalesce(sum(CASE WHEN label <> class AND prediction = class THEN 1 ELSE 0 END), 0) AS BIGINT) AS fp,
    CAST(coalesce(sum(CASE WHEN label = class AND prediction <> class THEN 1 ELSE 0 END), 0) AS BIGINT) AS fn
  FROM classes LEFT JOIN scored ON true GROUP BY class)
SELECT class, tp, fp, fn,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
FROM per"""

RULE_HARD_LABEL_AUC_SQL = f"""{_RULE},
c AS (SELECT sum(CASE WHEN label = 1 AND prediction = 1 THEN 1 ELSE 0 END) AS tp,
             sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos,
             sum(CASE WHEN label <> 1 AND prediction <> 1 THEN 1 ELSE 0 END) AS tn,
             sum(CASE WHEN label <> 1 THEN 1 ELSE 0 END) AS neg FROM scored)
SELECT CASE WHEN coalesce(pos, 0) = 0 OR coalesce(neg, 0) = 0 THEN NULL
            ELSE (tp / pos + tn / neg) / 2.0 END AS auc FROM c"""

ALCOHOL_ROC_AUC_SQL = f"""WITH {WINE_CTE},
s AS (SELECT label, features[11] AS score FROM ex_wine_lines),
per AS (SELECT score, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos,
               sum(CASE WHEN label <> 1 THEN 1 ELSE 0 END) AS neg FROM s GROUP BY score),
run AS (SELECT score, pos, neg,
               coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
        FROM per),
tot AS (SELECT CAST(coalesce(sum(pos), 0) AS BIGINT) AS n_pos, CAST(coalesce(sum(neg), 0) AS BIGINT) AS n_neg,
               sum(pos * (below + 0.5 * neg)) AS wins FROM run)
SELECT n_pos, n_neg, CASE WHEN n_pos = 0 OR n_neg = 0 THEN NULL ELSE wins / (n_pos * n_neg) END AS auc FROM tot"""

MISCLASSIFIED_WINE_EXAMPLES_SQL = f"""{_RULE}
SELECT file_name, line_no, label, prediction FROM scored WHERE prediction <> label"""

_SPLIT_DRAW = ("CAST(('0x' || substr(md5('split:11:' || file_name || ':' || CAST(line_no AS VARCHAR)), 1, 8))"
               "::BIGINT AS DOUBLE) / 4294967296.0")

RANDOM_SPLIT_EXAMPLES_SQL = f"""WITH {WINE_CTE}
SELECT file_name, line_no, CASE WHEN {_SPLIT_DRAW} < 0.6 THEN 'train' ELSE 'test' END AS split
FROM ex_wine_lines"""

_ORDERED = f"""WITH {WINE_CTE},
ordered AS (SELECT *, CASE WHEN row_number() OVER (ORDER BY file_name, line_no) <= 2939
                      THEN 'train' ELSE 'test' END AS split FROM ex_wine_lines)"""

ORDERED_SPLIT_EXAMPLES_SQL = f"{_ORDERED}\nSELECT file_name, line_no, split FROM ordered"

SPLIT_COUNTS_SQL = f"""{_ORDERED}
SELECT split, CAST(count(*) AS BIGINT) AS n, CAST(max(len(features)) AS INTEGER) AS width
FROM ordered GROUP BY split"""

RULE_CLASSIFICATION_REPORT_SQL = f"""{_ORDERED},
scored AS (SELECT split, label, CASE WHEN features[11] >= 10.5 THEN 1.0 ELSE 0.0 END AS prediction FROM ordered),
c AS (SELECT split, count(*) AS n,
        sum(CASE WHEN label = 1 AND prediction = 1 THEN 1 ELSE 0 END) AS tp,
        sum(CASE WHEN label = 1 AND prediction <> 1 THEN 1 ELSE 0 END) AS fn,
        sum(CASE WHEN label <> 1 AND prediction = 1 THEN 1 ELSE 0 END) AS fp,
        sum(CASE WHEN label <> 1 AND prediction <> 1 THEN 1 ELSE 0 END) AS tn
      FROM scored GROUP BY split)
SELECT split, CAST(n AS BIGINT) AS n, 1.0 - (tp + tn) / n AS error_rate, (tp + tn) / n AS accuracy,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision_1,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall_1,
  CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS precision_0,
  CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS recall_0,
  CASE WHEN tp + fn = 0 OR tn + fp = 0 THEN NULL ELSE (tp / (tp + fn) + tn / (tn + fp)) / 2.0 END AS hard_auc
FROM c"""

_QUALITY_RULE = f"""WITH {QUALITY_CTE},
scored AS (SELECT label, features[11] - 4.5 AS prediction FROM ex_wine_quality_lines)"""

QUALITY_RULE_RMSE_SQL = f"""{_QUALITY_RULE}
SELECT CAST(count(*) AS BIGINT) AS n, sqrt(avg((label - prediction) * (label - prediction))) AS rmse FROM scored"""

QUALITY_RULE_MSE_SQL = f"""{_QUALITY_RULE}
SELECT CAST(count(*) AS BIGINT) AS n, avg((label - prediction) * (label - prediction)) AS mse FROM scored"""

# Year lines: strip one CR, split at commas only, trim each token, 91 finite decimals.
YEAR_CTE = f"""
lines_year AS (SELECT DISTINCT file_name, line_no, line FROM year_lines),
tok_year AS (SELECT file_name, line_no, line,
                    list_transform(string_split(regexp_replace(line, '\\r$', ''), ','), lambda t: trim(t)) AS tok
             FROM lines_year),
ok_year AS (SELECT *, (len(tok) = 91 AND len(list_filter(tok, lambda t: NOT (regexp_full_match(t, {_NUMBER})
                        AND isfinite(TRY_CAST(t AS DOUBLE))))) = 0) AS ok FROM tok_year),
ex_year AS (SELECT file_name, line_no, CAST(tok[1] AS DOUBLE) AS year,
                   list_transform(tok[2:91], lambda t: CAST(t AS DOUBLE)) AS features FROM ok_year WHERE ok)"""

VALID_YEAR_EXAMPLES_SQL = f"WITH {YEAR_CTE}\nSELECT * FROM ex_year"

YEAR_FIRST_88_FEATURES_SQL = f"""WITH {YEAR_CTE}
SELECT file_name, line_no, year, features[1:88] AS features FROM ex_year"""

YEAR_THRESHOLD_LABEL_SQL = f"""WITH {YEAR_CTE}
SELECT file_name, line_no, year, CASE WHEN year >= 1965 THEN 1.0 ELSE 0.0 END AS label FROM ex_year"""

# Census lines: split at commas, trim, 15 fields, numeric fields finite, categories in the dictionary.
CENSUS_CTE = f"""
lines_census AS (SELECT DISTINCT file_name, line_no, line FROM census_lines),
f_census AS (SELECT file_name, line_no, line,
                    list_transform(string_split(regexp_replace(line, '\\r$', ''), ','), lambda t: trim(t)) AS f
             FROM lines_census),
shaped AS (SELECT * FROM f_census WHERE len(f) = 15),
fields AS (SELECT file_name, line_no, line,
  f[1] AS age, f[2] AS workclass, f[3] AS fnlwgt, f[4] AS education, f[5] AS education_num,
  f[6] AS marital_status, f[7] AS occupation, f[8] AS relationship, f[9] AS race, f[10] AS sex,
  f[11] AS capital_gain, f[12] AS capital_loss, f[13] AS hours_per_week, f[14] AS native_country,
  f[15] AS income FROM shaped),
ex_census AS (
  SELECT file_name, line_no,
    CAST(age AS DOUBLE) AS age, workclass, CAST(fnlwgt AS DOUBLE) AS fnlwgt, education,
    CAST(education_num AS DOUBLE) AS education_num, marital_status, occupation, relationship, race, sex,
    CAST(capital_gain AS DOUBLE) AS capital_gain, CAST(capital_loss AS DOUBLE) AS capital_loss,
    CAST(hours_per_week AS DOUBLE) AS hours_per_week, native_country, income
  FROM fields x
  WHERE list_bool_and(list_transform([age, fnlwgt, education_num, capital_gain, capital_loss, hours_per_week],
          lambda t: coalesce(regexp_full_match(t, {_NUMBER}) AND isfinite(TRY_CAST(t AS DOUBLE)), false)))
    AND EXISTS (SELECT 1 FROM census_vocab v WHERE v.column_name = 'workclass' AND v.category = x.workclass)
    AND EXISTS (SELECT 1 FROM census_vocab v WHERE v.column_name = 'education' AND v.category = x.education)
    AND EXISTS (SELECT 1 FROM census_vocab v WHERE v.column_name = 'marital_status' AND v.category = x.marital_status)
    AND EXISTS (SELECT 1 FROM census_vocab v WHERE v.column_name = 'occupation' AND v.category = x.occupation)
    AND EXISTS (SELECT 1 FROM census_vocab v WHERE v.column_name = 'relationship' AND v.category = x.relationship)
    AND EXISTS (SELECT 1 FROM census_vocab v WHERE v.column_name = 'race' AND v.category = x.race)
    AND EXISTS (SELECT 1 FROM census_vocab v WHERE v.column_name = 'sex' AND v.category = x.sex)
    AND EXISTS (SELECT 1 FROM census_vocab v WHERE v.column_name = 'native_country' AND v.category = x.native_country))"""

VALID_CENSUS_EXAMPLES_SQL = f"WITH {CENSUS_CTE}\nSELECT * FROM ex_census"

CENSUS_INCOME_LABEL_SQL = f"""WITH {CENSUS_CTE}
SELECT file_name, line_no, income, CASE WHEN contains(income, '<=50K') THEN 0.0 ELSE 1.0 END AS label
FROM ex_census"""


def _code(col: str) -> str:
    return (f"(SELECT v.code FROM census_vocab v WHERE v.column_name = '{col}' "
            f"AND v.category = e.{col})")


CENSUS_DICTIONARY_CODES_SQL = f"""WITH {CENSUS_CTE}
SELECT file_name, line_no, {', '.join(f'CAST({_code(c)} AS INTEGER) AS {c}' for c in
  ['workclass', 'education', 'marital_status', 'occupation', 'relationship', 'race', 'sex', 'native_country'])}
FROM ex_census e"""

CENSUS_FEATURE_VECTORS_SQL = f"""WITH {CENSUS_CTE}
SELECT file_name, line_no, CASE WHEN contains(income, '<=50K') THEN 0.0 ELSE 1.0 END AS label,
  [age, CAST({_code('workclass')} AS DOUBLE), fnlwgt, CAST({_code('education')} AS DOUBLE), education_num,
   CAST({_code('marital_status')} AS DOUBLE), CAST({_code('occupation')} AS DOUBLE),
   CAST({_code('relationship')} AS DOUBLE), CAST({_code('race')} AS DOUBLE), CAST({_code('sex')} AS DOUBLE),
   capital_gain, capital_loss, hours_per_week] AS features
FROM ex_census e"""

CENSUS_LABEL_INDEX_SQL = f"""WITH {CENSUS_CTE},
c AS (SELECT CASE WHEN contains(income, '<=50K') THEN '0.0' ELSE '1.0' END AS label_value, count(*) AS n
      FROM ex_census GROUP BY 1)
SELECT label_value, CAST(n AS BIGINT) AS n,
       CAST(row_number() OVER (ORDER BY n DESC, label_value) - 1 AS INTEGER) AS index FROM c"""

CENSUS_CATEGORY_RANKING_SQL = f"""WITH {CENSUS_CTE},
labelled AS (SELECT *, contains(income, '<=50K') AS low FROM ex_census),
entries AS ({' UNION ALL '.join(f"SELECT '{c}' AS column_name, {c} AS value, low FROM labelled" for c in
  ['workclass', 'education', 'marital_status', 'occupation', 'relationship', 'race', 'sex', 'native_country'])}),
by_value AS (SELECT column_name, value, count(*) AS n FROM entries GROUP BY ALL),
by_label AS (SELECT low, count(*) AS n FROM labelled GROUP BY low),
observed AS (SELECT column_name, value, low, count(*) AS n FROM entries GROUP BY ALL),
cells AS (
  SELECT v.column_name, v.value, l.low, coalesce(o.n, 0) AS seen, v.n * l.n / (SELECT count(*) FROM labelled) AS expected
  FROM by_value v CROSS JOIN by_label l
  LEFT JOIN observed o ON o.column_name = v.column_name AND o.value = v.value AND o.low = l.low),
scored AS (
  SELECT column_name, count(DISTINCT value) AS categories, sum((seen - expected) ** 2 / expected) AS chi_square,
         (count(DISTINCT value) - 1) * (count(DISTINCT low) - 1) AS degrees_of_freedom
  FROM cells GROUP BY column_name)
SELECT *, CAST(row_number() OVER (ORDER BY chi_square DESC, column_name) AS INTEGER) AS rank FROM scored"""

CENSUS_UNKNOWN_CATEGORIES_SQL = """
WITH lines_census AS (SELECT DISTINCT file_name, line_no, line FROM census_lines),
f AS (SELECT file_name, line_no,
             list_transform(string_split(regexp_replace(line, '\\r$', ''), ','), lambda t: trim(t)) AS f
      FROM lines_census),
shaped AS (SELECT * FROM f WHERE len(f) = 15),
cells AS (
  SELECT file_name, line_no, 'workclass' AS column_name, f[2] AS value FROM shaped UNION ALL
  SELECT file_name, line_no, 'education', f[4] FROM shaped UNION ALL
  SELECT file_name, line_no, 'marital_status', f[6] FROM shaped UNION ALL
  SELECT file_name, line_no, 'occupation', f[7] FROM shaped UNION ALL
  SELECT file_name, line_no, 'relationship', f[8] FROM shaped UNION ALL
  SELECT file_name, line_no, 'race', f[9] FROM shaped UNION ALL
  SELECT file_name, line_no, 'sex', f[10] FROM shaped UNION ALL
  SELECT file_name, line_no, 'native_country', f[14] FROM shaped)
SELECT column_name, value, CAST(count(*) AS BIGINT) AS lines
FROM cells c
WHERE NOT EXISTS (SELECT 1 FROM census_vocab v WHERE v.column_name = c.column_name AND v.category = c.value)
GROUP BY column_name, value"""

CENSUS_ALIGNED_PREDICTIONS_SQL = f"""WITH {CENSUS_CTE}
SELECT file_name, line_no, CASE WHEN contains(income, '<=50K') THEN 0.0 ELSE 1.0 END AS label,
       CASE WHEN education_num >= 13 AND hours_per_week >= 40 THEN 1.0 ELSE 0.0 END AS prediction
FROM ex_census"""

# LIBSVM lines: trimmed, comments and blanks skipped, label then ascending i:v pairs.
LIBSVM_CTE = f"""
lines_points AS (SELECT DISTINCT file_name, line_no, line FROM sparse_lines),
t AS (SELECT file_name, line_no, line, trim(line) AS tl FROM lines_points),
tok AS (SELECT *, list_filter(string_split(tl, ' '), lambda x: x <> '') AS tok FROM t
        WHERE tl <> '' AND NOT starts_with(tl, '#')),
parts AS (SELECT *, tok[2:] AS pairs,
                 list_transform(tok[2:], lambda p: TRY_CAST(split_part(p, ':', 1) AS INTEGER)) AS idx,
                 list_transform(tok[2:], lambda p: split_part(p, ':', -1)) AS vals FROM tok),
ok AS (SELECT *, (regexp_full_match(tok[1], {_NUMBER}) AND isfinite(TRY_CAST(tok[1] AS DOUBLE))
         AND len(list_filter(pairs, lambda p: NOT regexp_full_match(p, '[0-9]+:[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))) = 0
         AND len(list_filter(idx, lambda i: i IS NULL OR i <= 0)) = 0
         AND len(list_filter(vals, lambda v: NOT coalesce(isfinite(TRY_CAST(v AS DOUBLE)), false))) = 0
         AND (len(idx) <= 1 OR len(list_filter(range(2, len(idx) + 1), lambda k: idx[k] <= idx[k - 1])) = 0)) AS valid
       FROM parts),
pts AS (SELECT file_name, line_no, CAST(tok[1] AS DOUBLE) AS label,
               list_transform(idx, lambda i: CAST(i - 1 AS INTEGER)) AS indices,
               list_transform(vals, lambda v: CAST(v AS DOUBLE)) AS "values" FROM ok WHERE valid)"""

VALID_LIBSVM_POINTS_SQL = f"""WITH {LIBSVM_CTE},
sz AS (SELECT coalesce(max(indices[len(indices)]) + 1, 0) AS size FROM pts WHERE len(indices) > 0)
SELECT file_name, line_no, label, CAST((SELECT size FROM sz) AS INTEGER) AS size, indices, "values" FROM pts"""

_INVALID_LABELED = """(SELECT count(*) FROM ok_{t} WHERE NOT ok)"""

RAW_LINE_VALIDATION_SQL = f"""WITH {WINE_CTE}, {QUALITY_CTE}, {YEAR_CTE}, {CENSUS_CTE}, {LIBSVM_CTE},
stats AS (
  SELECT 'wine_lines' AS table_name, (SELECT count(*) FROM lines_wine_lines) AS lines,
         (SELECT count(*) FROM ok_wine_lines WHERE NOT ok) AS invalid,
         (SELECT count(*) FROM wine_lines) - (SELECT count(*) FROM lines_wine_lines) AS repeated_rows
  UNION ALL
  SELECT 'wine_quality_lines', (SELECT count(*) FROM lines_wine_quality_lines),
         (SELECT count(*) FROM ok_wine_quality_lines WHERE NOT ok),
         (SELECT count(*) FROM wine_quality_lines) - (SELECT count(*) FROM lines_wine_quality_lines)
  UNION ALL
  SELECT 'year_lines', (SELECT count(*) FROM lines_year), (SELECT count(*) FROM ok_year WHERE NOT ok),
         (SELECT count(*) FROM year_lines) - (SELECT count(*) FROM lines_year)
  UNION ALL
  SELECT 'census_lines', (SELECT count(*) FROM lines_census),
         (SELECT count(*) FROM lines_census) - (SELECT count(*) FROM ex_census),
         (SELECT count(*) FROM census_lines) - (SELECT count(*) FROM lines_census)
  UNION ALL
  SELECT 'sparse_lines', (SELECT count(*) FROM lines_points), (SELECT count(*) FROM ok WHERE NOT valid),
         (SELECT count(*) FROM sparse_lines) - (SELECT count(*) FROM lines_points))
SELECT table_name, CAST(lines AS BIGINT) AS lines, CAST(invalid AS BIGINT) AS invalid,
       CAST(repeated_rows AS BIGINT) AS repeated_rows FROM stats"""

FIRST_EXAMPLES_SQL = f"""WITH {WINE_CTE}, {QUALITY_CTE}, {YEAR_CTE},
allx AS (
  SELECT 'wine' AS dataset, file_name, line_no, label, features FROM ex_wine_lines UNION ALL
  SELECT 'quality', file_name, line_no, label, features FROM ex_wine_quality_lines UNION ALL
  SELECT 'year', file_name, line_no, year, features FROM ex_year),
ranked AS (SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY file_name, line_no) AS r FROM allx)
SELECT dataset, file_name, line_no, label, CAST(len(features) AS INTEGER) AS width, features
FROM ranked WHERE r = 1"""

_LANDED_WORDS = """
words AS (SELECT file_name, landed_at,
                 unnest(list_filter(string_split(regexp_replace(line, '\\r$', ''), ' '), lambda w: w <> '')) AS word
          FROM landed_lines)"""

LANDED_FILE_WORD_COUNTS_SQL = f"""WITH {_LANDED_WORDS}
SELECT file_name, landed_at, word, CAST(count(*) AS BIGINT) AS count FROM words GROUP BY ALL"""

POST_TOP_TAGS_SQL = """
WITH tags AS (SELECT created_at,
                     unnest(list_filter(string_split(text, ' '), lambda w: starts_with(w, '#'))) AS tag FROM posts),
w AS (SELECT s AS window_seconds,
             to_timestamp(floor(epoch_us(created_at) / (s * 1000000.0)) * s) AS window_start, tag
      FROM tags, (VALUES (60), (10)) v(s)),
c AS (SELECT window_seconds, window_start, tag, count(*) AS count FROM w GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY window_seconds, window_start ORDER BY count DESC, tag) AS rank,
             count(*) OVER (PARTITION BY window_seconds, window_start) AS distinct_tags FROM c)
SELECT CAST(window_seconds AS INTEGER) AS window_seconds, window_start, CAST(rank AS INTEGER) AS rank, tag,
       CAST(count AS BIGINT) AS count, CAST(distinct_tags AS BIGINT) AS distinct_tags
FROM r WHERE rank <= 10"""

EVENT_COUNTS_SQL = """
WITH e AS (SELECT CAST(floor(epoch_us(ts) / 2000000.0) AS BIGINT) AS k FROM messages),
c AS (SELECT k, count(*) AS events FROM e GROUP BY k),
g AS (SELECT unnest(range((SELECT min(k) FROM c), (SELECT max(k) FROM c) + 1)) AS k)
SELECT to_timestamp(g.k * 2) AS window_start, CAST(coalesce(c.events, 0) AS BIGINT) AS events
FROM g LEFT JOIN c ON g.k = c.k"""

QUARANTINED_LINES_SQL = f"""WITH {WINE_CTE}, {QUALITY_CTE}, {YEAR_CTE}, {CENSUS_CTE}, {LIBSVM_CTE}
SELECT 'wine_lines' AS table_name, file_name, line_no, line FROM ok_wine_lines WHERE NOT ok
UNION ALL SELECT 'wine_quality_lines', file_name, line_no, line FROM ok_wine_quality_lines WHERE NOT ok
UNION ALL SELECT 'year_lines', file_name, line_no, line FROM ok_year WHERE NOT ok
UNION ALL SELECT 'census_lines', l.file_name, l.line_no, l.line FROM lines_census l
          ANTI JOIN ex_census e ON l.file_name = e.file_name AND l.line_no = e.line_no
UNION ALL SELECT 'sparse_lines', l.file_name, l.line_no, l.line FROM lines_points l
          ANTI JOIN pts p ON l.file_name = p.file_name AND l.line_no = p.line_no
          WHERE trim(l.line) <> '' AND NOT starts_with(trim(l.line), '#')"""

FEATURE_SUMMARY_SQL = f"""WITH {WINE_CTE}, {QUALITY_CTE}, {YEAR_CTE},
cells AS (
  SELECT 'wine' AS dataset, i - 1 AS feature, features[i] AS value
    FROM ex_wine_lines, range(1, 12) r(i) UNION ALL
  SELECT 'quality', i - 1, features[i] FROM ex_wine_quality_lines, range(1, 12) r(i) UNION ALL
  SELECT 'year', i - 1, features[i] FROM ex_year, range(1, 91) r(i))
SELECT dataset, CAST(feature AS INTEGER) AS feature, CAST(count(*) AS BIGINT) AS n, avg(value) AS mean,
       stddev_samp(value) AS stddev, min(value) AS min, max(value) AS max
FROM cells GROUP BY dataset, feature"""
