"""DataFrame transforms over long-format (asset, time) tables."""
