-- All rows of the title-and-class metric in the period.
SELECT * FROM metric_rows WHERE metric = 'movie' AND window_start >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND window_start < TIMESTAMPTZ '2026-03-16 00:00:00+00'
