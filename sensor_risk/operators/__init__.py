"""DataFrame -> DataFrame operators. Every operator is lazy and distributed."""
