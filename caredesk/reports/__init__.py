"""Reports for support desk managers. Complaints are deduplicated unless noted otherwise."""
