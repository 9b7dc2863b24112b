-- Line feeds per text file.
SELECT file_name, CAST(length(content) - length(replace(content, chr(10), '')) AS BIGINT) AS lines FROM text_files
