"""Jobs that compose the other packages' DataFrame transformations, and read from and write to a warehouse."""
