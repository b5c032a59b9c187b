-- uses: sync_counts
SELECT * EXCLUDE (sync) FROM sync_counts WHERE sync = 'full'
