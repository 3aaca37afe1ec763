-- Each station's first usable entry.
-- uses: catalog_entries
SELECT * FROM catalog_entries QUALIFY entry_no = min(entry_no) OVER (PARTITION BY id)
