-- uses: segment_snapshots
SELECT * EXCLUDE (analysis_year) FROM segment_snapshots WHERE analysis_year = 2022
