"""DuckDB reference SQL for the queries in ``labels``."""

from doorplate.plans.inputs_sql import LINKS, VERDICTS

LABELS_READ = f"WITH {VERDICTS} SELECT file_id, is_match, entry_no, messy_address, canonical_address FROM file_labels"

LABELS_WRITE = """
SELECT round_no, is_match, row_number() OVER (PARTITION BY round_no, is_match ORDER BY pair_id) AS entry_no,
    messy_address, canonical_address
FROM labelled_pairs"""

MERGE_LABELS = f"""
WITH {VERDICTS} SELECT messy_address, canonical_address, is_match, label_count, disputed, from_file FROM verdicts"""

LABEL_CONTRADICTIONS = f"""
WITH RECURSIVE {VERDICTS},
joins AS (
    SELECT 'messy' AS side, messy_address AS address, 'canonical' AS next_side, canonical_address AS next_address
    FROM verdicts WHERE is_match
    UNION ALL SELECT 'canonical', canonical_address, 'messy', messy_address FROM verdicts WHERE is_match
),
reached(origin, side, address) AS (
    SELECT address, side, address FROM joins WHERE side = 'canonical'
    UNION SELECT origin, next_side, next_address FROM reached JOIN joins USING (side, address)
),
members AS (SELECT side, address, min(origin) AS group_address FROM reached GROUP BY ALL),
denials AS (
    SELECT m.group_address, count(*) AS denied
    FROM verdicts
    JOIN members m ON m.side = 'messy' AND m.address = messy_address
    JOIN members c ON c.side = 'canonical' AND c.address = canonical_address
    WHERE NOT is_match AND m.group_address = c.group_address GROUP BY ALL
)
SELECT side, address, group_address, count(*) OVER same AS member_count,
    count(*) FILTER (side = 'canonical') OVER same AS canonical_count, coalesce(denied, 0) AS contradictions
FROM members LEFT JOIN denials USING (group_address) WINDOW same AS (PARTITION BY group_address)"""

LABEL_QUEUE = f"""
WITH {LINKS},
text_pairs AS (
    SELECT f.complete_address AS messy_address, g.complete_address AS canonical_address, z, confidence,
        count(*) AS pair_count
    FROM scored JOIN filing_texts f ON filing_id = messy_id JOIN gazetteer g ON id = canonical_id GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY abs(z), pair_count DESC, messy_address, canonical_address)::INT AS queue_rank,
    messy_address, canonical_address, confidence, pair_count
FROM text_pairs ANTI JOIN labelled_pairs USING (messy_address, canonical_address)
QUALIFY queue_rank <= 100"""
