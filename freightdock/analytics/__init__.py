"""Reports over the loaded tables: traffic, billing, organisations and estimates."""
