SELECT id, url, title, developer, developer_link, icon, rating, reviews_count
FROM store_records
WHERE file_name = 'apps' AND id IS NOT NULL
QUALIFY record_no = max(record_no) OVER (PARTITION BY id)
