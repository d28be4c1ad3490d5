"""Reference SQL (DuckDB) for the cases that are picked for review."""

from payscope.plans.fact_sql import BROAD_SQL, TRANSACTIONS_CTE
from payscope.plans.flat_export_sql import AS_OF_EPOCH, CRC32_SQL

PAYMENT_ANOMALY_SAMPLE_SQL = f"""
WITH {TRANSACTIONS_CTE},
successes AS (
    SELECT * FROM transactions WHERE CASE transaction_type WHEN 'payin' THEN {BROAD_SQL} ELSE coalesce(status IN ('SUCCESS', 'PAID'), false) END
),
means AS (
    SELECT merchant_id, avg(CAST(amount_usd AS DOUBLE)) AS mean FROM successes
    WHERE CAST(transaction_time AS DATE) BETWEEN DATE '2025-11-23' AND DATE '2025-11-30' GROUP BY ALL
),
cases AS (
    SELECT 'payin' AS kind, CASE WHEN payrespinfo_code IS NOT NULL
                AND upper(payrespinfo_code) NOT IN ('SUCCESS', 'SUCCEEDED', 'APPROVAL', 'AUTORIZADO', 'PAID') THEN upper(payrespinfo_code)
                ELSE coalesce(upper(channel_order_status), 'UNKNOWN') END AS stratum, trade_no AS id, create_time AS t
    FROM payin_rows WHERE NOT coalesce(st IN ('SUCCESS', 'SUCCEEDED', 'APPROVAL', 'AUTORIZADO', 'PAID'), false)
    UNION
    SELECT 'payout', coalesce(st, 'UNKNOWN'), transaction_id, create_time FROM payout_rows WHERE NOT coalesce(st IN ('SUCCESS', 'PAID'), false)
    UNION
    SELECT transaction_type, 'EXTREME_AMOUNT', transaction_id, transaction_time FROM successes JOIN means USING (merchant_id)
    WHERE CAST(amount_usd AS DOUBLE) > 3 * mean
),
keyed AS (
    SELECT DISTINCT kind, stratum, id, CAST(({CRC32_SQL.format(s="id")} + {AS_OF_EPOCH}) % 1000000 AS BIGINT) AS k
    FROM cases WHERE CAST(t AS DATE) = DATE '2025-11-30'
)
SELECT kind AS transaction_type, stratum, id AS transaction_id, row_number() OVER w AS sample_rank,
       count(*) OVER (PARTITION BY kind, stratum) AS stratum_size
FROM keyed WINDOW w AS (PARTITION BY kind, stratum ORDER BY k, id) QUALIFY sample_rank <= 10
"""

_CONTACTS = r"""
rows AS (
    SELECT user_unique_identification AS u, email, phone FROM payout_orders UNION ALL SELECT user_id, email, phone FROM user_attributes
),
contacts AS (
    SELECT DISTINCT * FROM (
        SELECT u, 'email' AS kind, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS value FROM rows
        UNION ALL SELECT u, 'phone', regexp_replace(phone, '[^0-9]', '', 'g') FROM rows
    ) WHERE u IS NOT NULL AND value != ''
)"""

BLACKLIST_HITS_SQL = rf"""
WITH {TRANSACTIONS_CTE}, {_CONTACTS},
users AS (SELECT DISTINCT user_id AS u FROM transactions WHERE user_id IS NOT NULL),
known AS (
    SELECT * FROM contacts WHERE u IN (SELECT u FROM users)
    UNION ALL SELECT u, 'user_id', lower(regexp_replace(u, '^\s+|\s+$', '', 'g')) FROM users
),
entries AS (
    SELECT entry_id, lower(regexp_replace(kind, '^\s+|\s+$', '', 'g')) AS kind, value AS v, reason FROM blacklist
    WHERE listed_from <= DATE '2025-11-30' AND coalesce(listed_to >= DATE '2025-11-30', true)
),
hits AS (
    SELECT DISTINCT u, entry_id, k.kind, reason FROM known k JOIN entries e ON k.kind = e.kind AND k.value != '' AND k.value =
        CASE e.kind WHEN 'phone' THEN regexp_replace(v, '[^0-9]', '', 'g') ELSE lower(regexp_replace(v, '^\s+|\s+$', '', 'g')) END
)
SELECT u AS user_id, entry_id, kind, reason, count(t.status) AS success_count, CAST(sum(amount_usd) AS DOUBLE) AS volume_usd,
       max(transaction_date) AS last_date
FROM hits LEFT JOIN (
    SELECT * FROM transactions WHERE {BROAD_SQL} AND transaction_date BETWEEN DATE '2025-11-30' - 180 AND DATE '2025-11-30'
) t ON t.user_id = u
GROUP BY ALL
"""

LINKED_USERS_SQL = f"""
WITH RECURSIVE {_CONTACTS},
links AS (SELECT DISTINCT a.u AS a, b.u AS b FROM contacts a JOIN contacts b USING (kind, value)),
reach AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b),
groups AS (SELECT a AS u, min(b) AS g, count(*) AS n FROM reach GROUP BY a HAVING count(*) > 1),
shared AS (SELECT kind, value FROM contacts GROUP BY ALL HAVING count(*) > 1)
SELECT u AS user_id, any_value(g) AS group_id, any_value(n) AS group_size, count(*) AS shared_contacts
FROM groups JOIN contacts USING (u) JOIN shared USING (kind, value) GROUP BY u
"""
