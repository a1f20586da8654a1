-- Files that arrived after a later-extracted file had already arrived.
WITH files AS (SELECT file_name, extracted_at, min(delivered_at) AS delivered_at, count(DISTINCT line_no) AS n_lines
               FROM register_deltas GROUP BY file_name, extracted_at)
SELECT f.file_name, f.extracted_at, f.delivered_at,
       (epoch_us(f.delivered_at) - epoch_us(f.extracted_at)) / 1e6 AS delay_s, f.n_lines
FROM files f
WHERE EXISTS (SELECT 1 FROM files g WHERE g.extracted_at > f.extracted_at AND g.delivered_at < f.delivered_at)
