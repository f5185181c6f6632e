SELECT kind, ref_id, line_no, goods_id, ts, units_delta, volume_delta FROM ({movements})
