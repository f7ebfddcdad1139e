"""DuckDB SQL equivalents of the file digest jobs. Jobs that parse files have no SQL equivalent."""

FILE_FINGERPRINTS = """
SELECT file_id, size_bytes, input_md5,
       count(*) OVER (PARTITION BY input_md5) AS copies,
       min(file_id) OVER (PARTITION BY input_md5) AS first_file_id,
       input_md5 IN (SELECT input_md5 FROM processed_files) AS already_processed,
       count(DISTINCT input_md5) OVER (PARTITION BY file_path) AS path_versions
FROM (SELECT *, octet_length(content) AS size_bytes, md5(content) AS input_md5
      FROM inbox_files WHERE content IS NOT NULL)
"""

LOAD_PREVIEW = f"""
SELECT file_id, input_md5,
       CASE WHEN file_id = first_file_id AND NOT already_processed THEN 'new'
            WHEN force_rerun THEN 'forced' ELSE 'skipped_duplicate' END AS decision
FROM ({FILE_FINGERPRINTS}) JOIN inbox_files USING (file_id)
"""
