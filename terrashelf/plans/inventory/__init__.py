"""The bucket inventory and operator-supplied key lists."""
