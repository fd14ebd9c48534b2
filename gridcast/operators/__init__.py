"""DataFrame -> DataFrame transforms. Each takes series keys as columns, never a driver loop."""
