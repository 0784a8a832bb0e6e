${slice_filter}
