"""DataFrame -> DataFrame analyses. None of them collects; every result is lazy."""
