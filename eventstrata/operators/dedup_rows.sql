SELECT DISTINCT metadata, payload FROM bronze_page_load
