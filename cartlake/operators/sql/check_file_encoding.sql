SELECT path, try(decode(content)) IS NOT NULL AS utf8_ok FROM landing_files
