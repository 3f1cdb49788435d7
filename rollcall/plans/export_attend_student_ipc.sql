-- The exported fact holds exactly the fact's rows.
{attend_student}
