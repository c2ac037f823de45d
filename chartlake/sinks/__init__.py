"""Writers: landing zones and table load modes."""
