SELECT DISTINCT subj AS graph_id, obj AS reg_no FROM graph_triples WHERE pred = 'P472'
