SELECT topic, "partition", "offset", field_0, code, field_2 FROM regs_all
