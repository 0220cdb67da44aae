"""Column functions: JSON values by kind, nested paths, arrays, object keys."""
