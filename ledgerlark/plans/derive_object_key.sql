-- Each workbook's base name, stem and landing CSV key.
SELECT object_key, regexp_extract(object_key, '[^/]*$') AS file_name,
       regexp_replace(regexp_extract(object_key, '[^/]*$'), '\.[^.]*$', '') AS stem,
       'raw/apprentice/landed/' || regexp_replace(regexp_extract(object_key, '[^/]*$'), '\.[^.]*$', '') || '.csv' AS csv_key
FROM bucket_objects
WHERE starts_with(object_key, 'raw/workbooks/') AND (ends_with(object_key, '.xlsx') OR ends_with(object_key, '.xls'))
