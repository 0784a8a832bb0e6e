${validation_report}
