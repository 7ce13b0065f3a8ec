"""Ingestion jobs for service responses, CSV files, workbooks, uploads and extracts from source systems."""
