SELECT file_id, file_name, octet_length(content) AS size_bytes, to_base64(content) AS content_base64
FROM workbook_files
