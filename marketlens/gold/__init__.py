"""Gold (serving) layer: metrics per city, district and station."""
